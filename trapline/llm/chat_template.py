"""Chat template for rendering turns as training text and parsing them back."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# One token each for the two markers and the newlines after the role and the turn.
TURN_OVERHEAD_TOKENS = 4

TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    r"""Escape special tokens by inserting an extra backslash into every ``<|``, ``<\|`` and so on."""
    return re.sub(r"<(?=\\*+\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, escaped body and footer. The role is percent-encoded to prevent marker injection."""
    return f"{TURN_START}{quote(role)}\n", escape(text), f"{TURN_END}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into the original (role, text) pairs."""
    return [
        (unquote(role), unescape(body))
        for role, body in TURN_PATTERN.findall(formatted)
    ]
