"""Known licence texts and one-line notices, each with its SPDX identifier.

Short licences stand here; the longer ones are the files of ``full_licenses``.
"""

import re
from importlib.resources import files

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

"""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

"""

_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Text to identifier; a licence can have several texts, here with and without its title.
LICENSES = {
    _MIT_GRANT + _AS_IS: "MIT",
    "MIT License\n" + _MIT_GRANT + _AS_IS: "MIT",
    "The MIT License\n" + _MIT_GRANT + _AS_IS: "MIT",
    "The MIT License (MIT)\n" + _MIT_GRANT + _AS_IS: "MIT",
    _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + _ISC_AS_IS: "ISC",
    _ISC_GRANT + ".\n" + _ISC_AS_IS: "0BSD",
    _BSD_START + _BSD_AS_IS: "BSD-2-Clause",
    "BSD 2-Clause License\n" + _BSD_START + _BSD_AS_IS: "BSD-2-Clause",
    _BSD_START + _BSD_NAMES + _BSD_AS_IS: "BSD-3-Clause",
    "BSD 3-Clause License\n" + _BSD_START + _BSD_NAMES + _BSD_AS_IS: "BSD-3-Clause",
}

#: Files of ``full_licenses``, and how many paragraphs stand before the terms and are often left out.
FULL_LICENSES = {
    "Apache-2.0": 1,
    "Artistic-1.0-Perl": 1,
    "BSD-3-Clause": 0,
    "BSL-1.0": 1,
    "CC0-1.0": 3,
    "GFDL-1.2-only": 2,
    "GFDL-1.3-only": 2,
    "GPL-1.0-only": 3,
    "GPL-2.0-only": 2,
    "GPL-3.0-only": 2,
    "LGPL-2.0-only": 3,
    "LGPL-2.1-only": 3,
    "LGPL-3.0-only": 2,
    "MPL-1.1": 1,
    "MPL-2.0": 1,
    "Unlicense": 0,
    "Zlib": 0,
}
#: Where a text may end early: before its closing line, or before its appendix.
_CLOSING = re.compile(r"\n\s*(END OF TERMS AND CONDITIONS|APPENDIX: How|How to Apply These Terms|ADDENDUM: How|EXHIBIT A -|The End)", re.IGNORECASE)
_ADDRESS = re.compile(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA")
#: The Free Software Foundation's addresses over the years.
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]
#: A line to fill in; filled in, it is a copyright line and does not count.
_TO_FILL = re.compile(r"\n *Copyright \[yyyy\].*")


def full_wordings(text: str, heading: int) -> set[str]:
    """``text`` as it is found in use: with and without its heading and appendix, with each address."""
    ends = {text, *(text[: m.start()] for m in _CLOSING.finditer(text))}
    cut = {"\n\n".join(re.split(r"\n\s*\n", end.strip())[n:]) for end in ends for n in range(heading + 1)}
    return {new for t in cut for new in (t, _TO_FILL.sub("", t), *(_ADDRESS.sub(a, t) for a in _ADDRESSES))}


for _name, _heading in FULL_LICENSES.items():
    _text = (files(__package__) / "full_licenses" / f"{_name}.txt").read_text("utf-8")
    LICENSES |= dict.fromkeys(sorted(full_wordings(_text, _heading)), _name)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}
