"""License wording as templates with optional and replaceable regions.

The markup follows the one that license lists use::

    <<beginOptional>> ... <<endOptional>>      the words between may be missing
    <<var;name="holder";words="0-12">>         any 0 to 12 words stand here

Everything else is mandatory. Only words count: case (A-Z), punctuation and layout do not.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Wording that shows the license ``label``; ``name`` tells templates of one label apart."""

    name: str
    label: str
    text: str


# Short phrases that name a license wherever they stand.
PHRASES = [
    Template("mit phrase", "mit", "under the MIT License"),
    Template("apache phrase", "apache-2", "Apache License, Version 2"),
    Template("cc phrase", "cc-by-nc", "CC BY-NC"),
]

# One-line notices that put a work under a license.
NOTICES = [
    Template("gpl 3 notice", "gpl-3", """
        GNU General Public License <<beginOptional>>as published by the Free Software Foundation
        <<beginOptional>>either<<endOptional>><<endOptional>> version 3"""),
    Template("gpl 2 notice", "gpl-2", """
        GNU General Public License <<beginOptional>>as published by the Free Software Foundation
        <<beginOptional>>either<<endOptional>><<endOptional>> version 2"""),
    Template("lgpl notice", "lgpl", """
        GNU <<var;name="kind";words="1-1">> General Public License
        <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>either<<endOptional>> version <<var;name="version";words="1-2">>"""),
    Template("creative commons notice", "cc-by-sa", """
        licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>>
        Creative Commons Attribution ShareAlike <<beginOptional>><<var;name="version";words="2-2">>
        <<beginOptional>>International<<endOptional>><<endOptional>> License"""),
]

WARRANTY = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
    IN NO EVENT SHALL <<var;name="holders";words="2-12">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
    WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_HEAD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer.
    <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
BSD_TAIL = """
    THIS SOFTWARE IS PROVIDED BY <<var;name="holders";words="1-16">> "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""

# The operative text of whole licenses.
LICENSES = [
    Template("mit license", "mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        <<beginOptional>>and associated documentation files (the "Software")<<endOptional>>, to deal in the
        Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
        """ + WARRANTY),
    Template("isc license", "isc", """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies."""),
    Template("bsd 2 license", "bsd-2-clause", BSD_HEAD + BSD_TAIL),
    Template("bsd 3 license", "bsd-3-clause", BSD_HEAD + """
        <<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="organisation";words="1-12">> nor the names of
        <<beginOptional>>its<<endOptional>> contributors may be used to endorse or promote products derived from
        this software without specific prior written permission.""" + BSD_TAIL),
    Template("apache header", "apache-2", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use <<var;name="work";words="1-4">>
        except in compliance with the License. You may obtain a copy of the License at
        <<var;name="address";words="1-10">> Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied."""),
]

TEMPLATES = PHRASES + NOTICES + LICENSES
