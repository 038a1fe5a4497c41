"""Wordings of licence notices and short licence texts, to be found in documents."""

_CC = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
_NAMED = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}"] for kind in _CC for version in ("3.0", "4.0")},
}
_LEADS = ["Licensed under", "Released under", "This work is licensed under", "Distributed under the terms of"]

_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

_GNU_HEADER = """This {kind} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation{comma} {version}"""
_LATER = "either version {} of the License, or (at your option) any later version."
_GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")]
_COPYING = """Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
    allowed."""
_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}


def _creative_commons(kind: str, version: str) -> list[str]:
    """The notice of a Creative Commons licence and the opening of its legal code."""
    terms = "-".join(_CC_TERMS[k] for k in kind.split("-"))
    if version == "3.0":
        terms = terms.replace("NoDerivatives", "NoDerivs")
        return [f"Creative Commons {terms} 3.0 Unported License", f"Creative Commons Legal Code {terms} 3.0 Unported"]
    return [f"Creative Commons {terms} 4.0 International License",
            f"""Creative Commons {terms} 4.0 International Public License By exercising the Licensed Rights (defined below),
            You accept and agree to be bound by the terms and conditions of this Creative Commons {terms} 4.0 International
            Public License ("Public License")."""]


# standard file headers, and the openings of licence texts too long to be matched as a whole
_NOTICES = [
    *((licence, _GNU_HEADER.format(kind=kind, colon=":", comma=",", name=name, version=wording.format(version)))
      for licence, name, version in _GNU for kind in ("program", "library")
      for wording in (_LATER, "version {} of the License.")),
    ("GPL-2.0", f"""GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
        51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA {_COPYING}"""),
    ("GPL-3.0", f"""GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.
        <https://fsf.org/> {_COPYING}"""),
    ("LGPL-2.1", f"""GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software
        Foundation, Inc. 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA {_COPYING}"""),
    ("LGPL-3.0", f"""GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation,
        Inc. <https://fsf.org/> {_COPYING}"""),
    ("AGPL-3.0", f"""GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software
        Foundation, Inc. <https://fsf.org/> {_COPYING}"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
        that creates, contributes to the creation of, or owns Covered Software."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION 1. Definitions."""),
    ("BSD-3-Clause", _TEXTS["BSD-2-Clause"] + """ 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written
        permission."""),
    *((f"CC-{kind}-{version}", text) for kind in _CC for version in ("3.0", "4.0")
      for text in _creative_commons(kind, version)),
]

# (licence, wording) pairs: every way to name a licence, its headers, and the texts themselves
LICENSE_TEMPLATES = [(name, f"{lead} {wording}") for name, wordings in _NAMED.items()
                     for wording in wordings for lead in _LEADS] + _NOTICES + list(_TEXTS.items())
