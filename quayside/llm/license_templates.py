"""Default templates for license scanning: common license names and their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text and the label assigned to its matches. A `min_score` of 1 requires a word-for-word match."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases that identify a license family.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Names of specific licenses.
NAMES = (
    Template("agpl", "affero general public license"),
    Template("apache-2.0", "apache license, version 2.0"),
    Template("apache-2.0", "apache license 2.0"),
    Template("bsd-2-clause", "bsd 2-clause"),
    Template("bsd-3-clause", "bsd 3-clause"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by-nc"),
    Template("cc-by-nd", "cc by-nd"),
    Template("cc-by-sa", "cc by-sa"),
    Template("cc0", "cc0 1.0"),
    Template("gfdl", "gnu free documentation license"),
    Template("gpl-2.0", "general public license, version 2"),
    Template("gpl-3.0", "general public license, version 3"),
    Template("lgpl", "lesser general public license"),
    Template("mit", "mit license"),
    Template("mpl", "mozilla public license"),
)

# Opening sentences of each license's standard notice. Copies often differ by a few words, so matching is fuzzy.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
        0.8,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.8,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software",
        0.8,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        0.8,
    ),
)

TEMPLATES = (*BASE_PHRASES, *NAMES, *NOTICES)
