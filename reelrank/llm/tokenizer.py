"""Byte-level BPE tokenizer backed by a vocabulary file of merge ranks."""

import base64
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from reelrank.llm.words import lengths_to_offsets
from reelrank.sources.files import Folder

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. No match contains whitespace after a non-whitespace character.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a pre-token, so texts are encoded in chunks. Chunks end at word
# boundaries, which leaves the tokens unchanged, unless no word ends within 4,096 characters.
CHUNK_PATTERN = re.compile(r".{1,4096}\Z|.{0,4095}\S(?=[ \n])|.{4096}", re.DOTALL)


class Tokenizer:
    """Encodes batches of texts. Special token strings are encoded as ordinary text."""

    def __init__(self, rank_lines: str):
        self._rank_lines = rank_lines

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a vocabulary file with a Base64 token and its rank per line, by default from ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        directory, _, filename = path.rpartition("/")
        return cls(Folder(spark.sparkContext, directory or ".").read_text(filename))

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, self._rank_lines.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        chunked = [CHUNK_PATTERN.findall(text) for text in texts.to_pylist()]
        tokens = [
            self.encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunks in chunked
            for chunk in chunks
        ]
        offsets = lengths_to_offsets([len(ids) for ids in tokens])[
            lengths_to_offsets([len(chunks) for chunks in chunked])
        ]
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.zeros(0, np.uint32), *tokens]).view(np.int32)
        )
