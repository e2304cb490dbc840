"""Write pages to WARC archives, recompress and index them per record, and read records through the index."""
