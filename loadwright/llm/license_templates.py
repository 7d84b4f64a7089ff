"""Templates of public license texts and notices, labeled with SPDX identifiers where available.

Words in braces are required for a match; without them, a notice would refer to a different license or none.
"""

# License texts and standard notices, as published by the license stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above {copyright notice} and this permission notice appear in all copies.
"""
_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_MPL = """
This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the Free
Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.
"""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# (license ID, template text) pairs. A license can have multiple templates.
TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "Released under the {MIT License}"),
    ("MIT", "Licensed under the {MIT License}"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_2 + _BSD_THIRD_CLAUSE),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("MPL-2.0", _MPL),
    (
        "Unlicense",
        "This is free and {unencumbered} software released into the {public domain}",
    ),
    ("All-Rights-Reserved", "{All rights reserved}"),
    *(
        (license_id, template.format(name=name, version=version))
        for license_id, name, version in _GNU_LICENSES
        for template in (
            _GNU_NOTICE,
            "licensed under the {{{name}}}, version {{{version}}}",
        )
    ),
    *(
        (f"CC-{code}-4.0", template)
        for code, name in _CREATIVE_COMMONS_LICENSES
        for template in (
            f"Licensed under {{CC {code} 4.0}}",
            f"licensed under a {{Creative Commons {name} 4.0}} International License",
        )
    ),
)
