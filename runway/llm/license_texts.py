"""Notices by which common licenses are declared, as published by their authors."""

LICENSE_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "MIT (short)": "Released under the MIT License.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "Apache-2.0 (short)": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions: The origin of this software must not be misrepresented; you must not
        claim that you wrote the original software.""",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy
        at http://www.boost.org/LICENSE_1_0.txt)""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work.""",
}

# The headers of the GNU licenses differ in the license's name and version.
GNU_HEADER = """{work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
for _id, (_name, _version) in GNU_LICENSES.items():
    LICENSE_NOTICES[_id] = GNU_HEADER.format(work="This program", name=_name, version=_version)
    LICENSE_NOTICES[f"{_id} (short)"] = f"This work is licensed under the GNU {_name}, version {_version}."

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _id, _name in CREATIVE_COMMONS.items():
    for _version, _scope in [("4.0", "International"), ("3.0", "Unported")]:
        LICENSE_NOTICES[f"CC-{_id}-{_version}"] = f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License."
        LICENSE_NOTICES[f"CC-{_id}-{_version} (short)"] = f"Licensed under CC {_id} {_version}."
