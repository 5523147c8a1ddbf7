import pytest

from revue.llm.licenses import scan

NOTICES = {
    "// SPDX-License-Identifier: GPL-3.0-only": "gpl-3",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2-or-later",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: BSL-1.0": "bsl-1",
    "It comes under the Expat license.": "mit",
    "Code is GPLv3, see COPYING": "gpl-3",
    "licensed under the AGPL v3 or later": "agpl-3-or-later",
    "under the GNU General Public License version 2 or later": "gpl-2-or-later",
    "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or\n"
    "(at your option) any later version.": "lgpl-3-or-later",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Neither the name of the University nor the names of its contributors may be used to endorse or promote products. License": "bsd-3-clause",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "A general public meeting was held; permission to speak was granted": None,
    "Apache 2 helicopters need no license": None,
}


@pytest.fixture(scope="module")
def labels(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id int, text string")
    return {r.text: {d.label for d in r.detections} for r in scan(docs).collect()}


@pytest.mark.parametrize("text", NOTICES)
def test_notice(labels, text):
    assert labels[text] == ({NOTICES[text]} if NOTICES[text] else set())
