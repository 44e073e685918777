"""Templates for common license texts and notices, labeled by SPDX identifier.

Square brackets mark required phrases that distinguish licenses with otherwise identical wording.
"""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_WARRANTY = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. The Software is provided "as is", without warranty of any kind, express or implied,
    including but not limited to the warranties of merchantability, fitness for a particular
    purpose and noninfringement. In no event shall the authors or copyright holders be liable for
    any claim, damages or other liability, whether in an action of contract, tort or otherwise,
    arising from, out of or in connection with the Software or the use or other dealings in the
    Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_ISC_WARRANTY = """
    The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or
    performance of this software."""
_APACHE = """
    Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" basis, without
    warranties or conditions of any kind, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_MOZILLA = """
    This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a
    copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_UNLICENSE_ENDING = """
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
    any and all copyright interest in the software to the public domain. We make this dedication
    for the benefit of the public at large and to the detriment of our heirs and successors. We
    intend this dedication to be an overt act of relinquishment in perpetuity of all present and
    future rights to this software under copyright law. The software is provided "as is", without
    warranty of any kind, express or implied, including but not limited to the warranties of
    merchantability, fitness for a particular purpose and noninfringement. In no event shall the
    authors be liable for any claim, damages or other liability, whether in an action of contract,
    tort or otherwise, arising from, out of or in connection with the software or the use or other
    dealings in the software."""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    [{name}] as published by the Free Software Foundation, either [version {version}] of the
    License, or (at your option) any later version. This program is distributed in the hope that it
    will be useful, but without any warranty; without even the implied warranty of merchantability
    or fitness for a particular purpose. See the {name} for more details."""

# Identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Identifiers recognized in SPDX-License-Identifier lines.
_SPDX_IDENTIFIERS = (
    *"Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause".split(),
    *"BSD-3-Clause-Clear CC0-1.0 EPL-2.0 ISC MIT MIT-0 MPL-2.0 Unlicense".split(),
    *(
        spdx_id + suffix
        for spdx_id, *_ in _GNU_LICENSES
        for suffix in ("", "-only", "-or-later")
    ),
    *(f"CC-{short}-4.0" for short, _ in _CREATIVE_COMMONS_LICENSES),
)

TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "Released under the [MIT License]."),
    ("MIT", "Licensed under the [MIT License]."),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_WARRANTY),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]."),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    # Include the full texts so their warranty disclaimers aren't reported as partial MIT matches.
    ("ISC", _ISC + _ISC_WARRANTY),
    ("Unlicense", _UNLICENSE + _UNLICENSE_ENDING),
    *(
        (identifier, template.format(name=name, version=version))
        for identifier, name, version in _GNU_LICENSES
        for template in (
            _GNU,
            "This work is licensed under the [{name}], [version {version}].",
        )
    ),
    *(
        (f"CC-{short}-4.0", template)
        for short, long in _CREATIVE_COMMONS_LICENSES
        for template in (
            f"Licensed under [CC {short} 4.0].",
            f"This work is licensed under a Creative [Commons {long} 4.0] International License.",
        )
    ),
    ("CC0-1.0", "[CC0 1.0] Universal Public Domain Dedication."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (identifier, f"SPDX-License-Identifier: [{identifier}]")
        for identifier in _SPDX_IDENTIFIERS
    ),
)
