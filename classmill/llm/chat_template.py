"""The chat template: each turn is a ``### <role>:`` line followed by its text, ``</turn>`` and a newline.

Marker-like sequences in roles and texts are escaped with a backslash, and literal backslashes are doubled, so content
can never open or close a turn. Removing the backslash before each escaped character restores the original text.
"""

from __future__ import annotations

import re

TURN_END = "</turn>\n"

_TURN_PATTERN = re.compile(r"### (.*?):\n(.*?)</turn>\n", re.DOTALL)
_HASH_RUN_PATTERN = re.compile("###+")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def turn_start(role: str) -> str:
    """Return the role header that precedes a turn's text."""
    return "### " + escape(role).replace("\n", "\\\n") + ":\n"


def escape(text: str) -> str:
    """Escape backslashes and turn markers in ``text``."""
    text = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    return _HASH_RUN_PATTERN.sub(lambda match: "\\".join(match[0]), text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
