"""Templates for common license notices, as (SPDX identifier, notice text) pairs."""

LICENSE_TEMPLATES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("LicenseRef-Public-Domain", "This work has been released into the public domain."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.",
    ),
    (
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    (
        "GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
    ),
    (
        "GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0.")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)
