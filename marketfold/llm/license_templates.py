"""Licence wording as templates.

``<<optional>> ... <</optional>>`` encloses words that may be absent, and
``<<any N>>`` stands for up to N words of any kind (names, countries), and
``<<version>>`` for a version number such as 3 or 4.0. Everything else is
mandatory wording; case and punctuation do not count.
"""

_CC = "Licensed under <<optional>>a<</optional>> <<optional>>the<</optional>>"


def _creative_commons(code: str, *names: str) -> list[str]:
    """Templates for a licence's short code and the spellings of its full name. Only
    behind a version number may other words stand, such as a country."""
    return [f"{_CC} CC {code}"] + [
        f"{_CC} Creative Commons {name} <<optional>><<version>> <<any 3>><</optional>> License" for name in names
    ]


_NC = ("NonCommercial", "Non Commercial")
_SA = ("ShareAlike", "Share Alike")
_ND = ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")

TEMPLATES: dict[str, list[str]] = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<optional>>(including the next paragraph)<</optional>> shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
        OR THE USE OR OTHER DEALINGS IN THE SOFTWARE""",
    ],
    "apache": [
        "Licensed under the Apache License <<optional>>Version <<version>><</optional>>",
        "Released under the Apache License <<optional>>Version <<version>><</optional>>",
    ],
    "gpl": [
        """<<optional>>This <<any 4>> is<</optional>> licensed under the GNU
        <<optional>>Lesser<</optional>> <<optional>>Affero<</optional>> General Public License
        <<optional>>version <<version>><</optional>>""",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        <<optional>>Lesser<</optional>> <<optional>>Affero<</optional>> General Public License as published by
        the Free Software Foundation""",
    ],
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-sa": _creative_commons("BY SA", *(f"Attribution {sa}" for sa in _SA)),
    "cc-by-nd": _creative_commons("BY ND", *(f"Attribution {nd}" for nd in _ND)),
    "cc-by-nc": _creative_commons("BY NC", *(f"Attribution {nc}" for nc in _NC)),
    "cc-by-nc-sa": _creative_commons("BY NC SA", *(f"Attribution {nc} {sa}" for nc in _NC for sa in _SA)),
    "cc-by-nc-nd": _creative_commons("BY NC ND", *(f"Attribution {nc} {nd}" for nc in _NC for nd in _ND)),
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<optional>>1.<</optional>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<optional>>2.<</optional>> Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution. <<optional>><<optional>>3.<</optional>> All advertising materials mentioning features or
        use of this software must display the following acknowledgement: This product includes software developed
        by <<any 20>><</optional>> <<optional>><<optional>><<version>><</optional>> Neither the name of <<any 12>>
        nor the names of <<any 12>> may be used to endorse or promote products derived from this software without
        specific prior written permission.<</optional>> THIS SOFTWARE IS PROVIDED BY <<any 12>> "AS IS" AND ANY
        EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY DIRECT,
        INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
        HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE""",
    ],
}

#: A label that says less than another one found at the same place.
IMPLIED = {
    "cc-by-sa": "cc-by",
    "cc-by-nd": "cc-by",
    "cc-by-nc": "cc-by",
    "cc-by-nc-sa": "cc-by-nc",
    "cc-by-nc-nd": "cc-by-nc",
}
