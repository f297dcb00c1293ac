"""Texts and notices of well-known licences, by SPDX identifier."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAME_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Whole licences; a title line before the text is optional.
FULL_TEXTS = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_DISCLAIMER}"),
    ("ISC", f"ISC License\n{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_DISCLAIMER}"),
    ("0BSD", f"{ISC_GRANT}.\n{ISC_DISCLAIMER}"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAME_CONDITION + BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + BSD_CONDITIONS + BSD_NAME_CONDITION + BSD_DISCLAIMER),
]

# SHA-256 of the canonical form of longer texts; where a licence ends with advice
# on how to apply it, also of its terms alone.
FULL_DIGESTS = [
    ("Apache-2.0", "b8b296eb06ff295b06cda87697c3d3736fb7f3ce6be4b5ec174a7f6fdbbbf3f2"),
    ("Apache-2.0", "b4b16f8fb2e6ad6e430f607f295dd4e31680ee151da54f9e0888629f14c0d67a"),
    ("CC0-1.0", "b2e4aa80b16fcae6259fb4fe1336f241a1eed7a2de7774f1ff7e9b4f619d50fc"),
    ("GPL-1.0-only", "96d8975675658bd5f4e4d53ec7a4f09557e18731f64cc6e4f8c1ba1d8401f57e"),
    ("GPL-1.0-only", "4c562cea2ff0a325d4feb0cbaad906873a5e096d000af2c0836fbd8534dbd97f"),
    ("GPL-2.0-only", "991f9f4266b1430f202baafdbe6155ee32e9429bbd7c10909e33c44b6b2de696"),
    ("GPL-2.0-only", "da8cd5256928faa8bc486d37723e14bfd9be0873e14824d4e450d117434e53aa"),
    ("GPL-3.0-only", "996b972b1809cbceba91cb7b6a743ca4aeabdd712dfa72e690e8398c67143db1"),
    ("GPL-3.0-only", "058282eedf05f379dd4b7874cd9920680569a2b7e0bcdc37f7194366a44b5faf"),
    ("LGPL-2.0-only", "83d9dcd8b8792b5b49568ccfad9f29e0938ba5c02e3a341b193113f5b58797a6"),
    ("LGPL-2.0-only", "fb91332608d25456bda9bee10bd65d7f8ada434f21660a973cf06321e62620ce"),
    ("LGPL-2.1-only", "71016ccbecf866a5d38d7a0480b7a05a32fb0df2386a704573e7c701d062eff5"),
    ("LGPL-2.1-only", "952af69b06721eef9c2325b085c3f022081eb5d1decfd6396932101134159aa8"),
    ("LGPL-3.0-only", "c65f81ab7c807ae935259d62cddd9450dac2a61a70c34c4e818228ce0e66f33c"),
    ("MPL-1.1", "3fc2591abfcc3c689dacb42170c6f5ee3d28d9a2436d9cbe7c05c2738754a5cb"),
    ("MPL-2.0", "17e82ef91ee3f19f1678241eb33a9819ab68adc1651352269fe01be404b562da"),
    ("GFDL-1.2-only", "e3b444bc3d551e5bc1d906d675761c1ba4faee8581de8a78e9f0737535872b98"),
    ("GFDL-1.3-only", "736324d7a1b8898e431577e763b05fd5903ee6147c29a3e815551baacd9c203f"),
]

# How notices name a licence, after "licensed under".
NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0-only", "the GNU General Public License, version 2"),
    ("GPL-3.0-only", "the GNU General Public License, version 3"),
    ("LGPL-2.1-only", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
]
