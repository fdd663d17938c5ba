"""Templates for the standard text of common licenses and license notices.

``[...]`` marks optional text. ``{name}`` and ``{name:min-max}`` are placeholders for any words.
"""

_WARRANTY_DISCLAIMER = """
    [This software is provided by {owner} "as is" and any express or implied warranties, including,
    but not limited to, the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed.]
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {bullet:0-1} Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    {bullet:0-1} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""


def _gnu_notice(family: str, version: str) -> str:
    return f"""
        [This {{work:1-2}} is] [free software: you can redistribute it and/or modify it] [licensed]
        under [the terms of] the GNU {family} Public License
        [as published by the Free Software Foundation] [either] version {version}
        [of the License] [or (at your option) any later version]
    """


def _creative_commons_notices(terms: str) -> list[str]:
    prefix = "[This {work:1-2} is] [licensed under {article:0-1}] Creative Commons"
    versions = "2.0", "2.5", "3.0", "4.0"
    return [
        f"{prefix} {terms} {version} [International] [License]" for version in versions
    ]


LICENSE_TEMPLATES = {
    "mit": [
        "[Released] [Licensed] under [the terms of] the MIT License",
        """
        [MIT License] [Copyright {holder}] Permission is hereby granted, free of charge, to any
        person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the Software, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions: The above copyright notice and this permission notice [(including
        the next paragraph)] shall be included in all copies or substantial portions of the
        Software. [The Software is provided "as is", without warranty of any kind]
        """,
    ],
    "apache-2": [
        """
        [Licensed under the] Apache License, Version 2[.0] [(the "License"); you may not use this
        {file:1-2} except in compliance with the License.]
        """
    ],
    "bsd-2-clause": [f"{_BSD_CONDITIONS} This software is provided"],
    "bsd-3-clause": [
        f"""
        {_BSD_CONDITIONS} {{bullet:0-1}} Neither the name of {{owner}} nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission. {_WARRANTY_DISCLAIMER}
        """
    ],
    "isc": [
        """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """
    ],
    "gpl-2": [_gnu_notice("General", "2")],
    "gpl-3": [_gnu_notice("General", "3")],
    "lgpl-2.1": [_gnu_notice("Lesser General", "2.1")],
    "lgpl-3": [_gnu_notice("Lesser General", "3")],
    "agpl-3": [_gnu_notice("Affero General", "3")],
    "mpl-2": [
        """
        [This Source Code Form is] subject to the terms of the Mozilla Public License, [v.]
        [version] 2.0
        """
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "cc0": ["[Creative Commons] CC0 1.0 [Universal] [Public Domain Dedication]"],
    "cc-by": ["[Licensed under] CC BY 4.0", *_creative_commons_notices("Attribution")],
    "cc-by-sa": [
        "[Licensed under] CC BY-SA [4.0]",
        *_creative_commons_notices("Attribution-ShareAlike"),
    ],
    "cc-by-nc": [
        "[Licensed under] CC BY-NC [4.0]",
        *_creative_commons_notices("Attribution-NonCommercial"),
    ],
    "all-rights-reserved": ["[Copyright {holder}] All rights reserved."],
}
