"""Well-known notices by which texts state their licence, and short phrases that state one by themselves."""

# Phrases that count at every place where their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "artistic": [
        "The intent of this document is to state the conditions under which a Package may be copied, such that the"
        " Copyright Holder maintains some semblance of artistic control over the development of the package",
        "Released under the Artistic License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Released under the BSD License.",
    ],
    "boost": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute,"
        " execute, and transmit the Software",
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-nc-nd": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "cc-by-nc-sa": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring"
        " rights to this software to the public domain worldwide.",
        "the person associating CC0 with a Work (the Affirmer), to the extent that he or she is an owner of Copyright and"
        " Related Rights in the Work, voluntarily elects to apply CC0 to the Work",
    ],
    "cddl": [
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the"
        " License). You may not use this file except in compliance with the License.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v1.0 which accompanies this distribution, and is available at",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        " Documentation License",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the"
        " GNU General Public License, supplemented by the additional permissions listed below",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        "Released under the MIT License.",
    ],
    "mpl-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use"
        " this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "zlib": [
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held"
        " liable for any damages arising from the use of this software.",
    ],
}
