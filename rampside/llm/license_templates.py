"""License names and standard notices used as templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a license.

    A span matches if its score is at least `min_score`. Each insertion or deletion may shift its
    alignment with the template by up to `max_drift` words.
    """

    name: str
    label: str
    text: str
    min_score: float = 1.0
    max_drift: int = 0


def make_phrase_template(label: str, text: str) -> Template:
    """Create a template for a license name that requires an exact match."""
    return Template(text, label, text)


def make_notice_template(label: str, text: str) -> Template:
    """Create a template for a license notice that tolerates minor edits."""
    return Template(f"{label} notice", label, text, min_score=0.75, max_drift=8)


BASE_TEMPLATES = (
    make_phrase_template("mit", "mit license"),
    make_phrase_template("apache", "apache license"),
    make_phrase_template("gpl", "general public license"),
)

# Additional license names, plus the opening sentences of the official license notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    make_phrase_template("lgpl", "lesser general public license"),
    make_phrase_template("agpl", "affero general public license"),
    make_phrase_template("mpl", "mozilla public license"),
    make_phrase_template("epl", "eclipse public license"),
    make_phrase_template("bsd", "bsd license"),
    make_phrase_template("cc-by", "creative commons attribution"),
    make_phrase_template("cc-by-nc", "cc by nc"),
    make_phrase_template("cc-by-nd", "cc by nd"),
    make_phrase_template("cc-by-sa", "cc by sa"),
    make_notice_template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    make_notice_template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    make_notice_template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    make_notice_template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    make_notice_template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    ),
    make_notice_template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    make_notice_template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)
