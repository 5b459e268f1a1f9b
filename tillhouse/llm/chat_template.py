"""Chat template formatting and parsing, with reversible escaping of control sequences.

A turn is `<turn>ROLE<text>TEXT</turn>` followed by a newline. In a role or text, escaping inserts a backslash after any
"<" that starts one of these markers or a special token such as `<|endoftext|>`, even if backslashes already follow the
"<". Unescaping removes that backslash and restores the text exactly.
"""

from __future__ import annotations

import re

TURN_END = "</turn>\n"
_CONTROL_LOOKAHEAD = r"(?=\\*(?:/?turn>|text>|\|))"
_ESCAPE_PATTERN = re.compile(f"<{_CONTROL_LOOKAHEAD}")
_UNESCAPE_PATTERN = re.compile(rf"<\\{_CONTROL_LOOKAHEAD}")
_TURN_PATTERN = re.compile(f"<turn>(.*?)<text>(.*?){TURN_END}", re.DOTALL)


def escape(text: str) -> str:
    """Escape template markers and special tokens in the text."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _UNESCAPE_PATTERN.sub("<", text)


def format_turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, body and end marker, to be tokenized separately so no token crosses a loss mask boundary."""
    return f"<turn>{escape(role)}<text>", escape(text), TURN_END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
