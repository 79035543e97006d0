"""Public licence notices by family, notices of other licences, and sentences that only sound like them."""

TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "Licensed under the AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/",
    ),
    "CC BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by-nd/4.0/",
    ),
    "CC BY-NC-ND": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by-nc-nd/4.0/",
    ),
    "CC BY-NC-SA": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by-nc-sa/4.0/",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0 Universal.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "CC BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "CC BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GNU GPL v3.",
        "Licensed under the GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "MIT": (
        "Released under the MIT License.",
        "MIT licensed.",
        "Distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ),
}

# Words around the name of a licence. They tell nothing about its family.
FRAMES: tuple[str, ...] = (
    "Released under the license. Licensed under the license. Distributed under the terms of the license.",
    "This work, program, library, software, project, code or package is licensed under a license or the public license.",
    "This program and the accompanying materials are made available under the terms of the license.",
    "Licensed under the public license, version 1.0, version 1.1, version 2.0, version 2.1, version 3.0 or version 4.0 or later.",
    "This source code form is subject to the terms of the license, v. 1.0, v. 2.0, v3.",
    "This program or library is free software: you can redistribute it and/or modify it under the terms of the license as published by the foundation, either version 2 or version 3 of the license, or (at your option) any later version.",
    "You should have received a copy of the license along with this program or library.",
    "Use of this source code is governed by a license that can be found in the LICENSE file.",
    "SPDX-License-Identifier: 1.0-only 1.1-only 2.0-only 2.1-only 3.0-only 4.0-only 1.0-or-later 2.0-or-later 2.1-or-later 3.0-or-later",
    "To view a copy of this license, visit http://www.org/licenses/ 1.0 2.0 3.0 4.0",
    "You may obtain a copy of the license at http://www.org/licenses/LICENSE-2.0",
    "Text is available under the license; additional terms may apply.",
    "4.0 International License",
)

# Notices of licences that have no family here: those the classifier learns as unknown,
# and those kept out of training, which its probabilities are calibrated on.
OTHER_LICENCES: tuple[str, ...] = (
    "Licensed under the Common Development and Distribution License, version 1.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "SPDX-License-Identifier: EUPL-1.2",
    "Distributed under the Boost Software License, Version 1.0.",
    "This font software is licensed under the SIL Open Font License, Version 1.1.",
    "This program is licensed under the terms of the Artistic License 2.0.",
    "SPDX-License-Identifier: Zlib",
)
LEFT_OUT_LICENCES: tuple[str, ...] = (
    "This software is governed by the CeCILL license under French law.",
    "Released under the PostgreSQL License.",
    "Licensed under the Microsoft Public License.",
    "Distributed under the terms of the Python Software Foundation License, version 2.",
    "This work is licensed under the Open Software License, version 3.0.",
    "SPDX-License-Identifier: OSL-3.0",
    "Licensed under the Academic Free License 3.0.",
    "This program is licensed under the IBM Public License, version 1.0.",
)

NOT_LICENCES: tuple[str, ...] = (
    "The council granted permission to build a new library on the old market square.",
    "He lost his driving license after the accident and had to take the bus.",
    "All rights reserved. No part of this book may be copied without written permission.",
    "The software was released in March and the next version is planned for the summer.",
    "Please read the terms and conditions before you use the website.",
    "The general public was invited to view the work of the foundation.",
    "The shop sells wine under a license issued by the city.",
    "Students at MIT presented their work to the public.",
    "The Apache helicopter was delivered to the army last year.",
    "A copy of the report is available free of charge at the town hall.",
    "The license fee covers radio and television, not the use of software.",
    "Copyright law protects authors; patents protect inventions.",
    "Source code is text that a compiler turns into a program.",
    "The version of events published by the newspaper was wrong.",
    "Creative people and the commons they share were the topic of the evening.",
    "Attribution of the painting to the master is not certain.",
    "The notice on the door says that the office is closed.",
    "License plates must be fixed to the front and the back of the car.",
    "This file contains the names of all members of the library.",
    "The wildebeest, or gnu, lives in the public parks of the south.",
)
