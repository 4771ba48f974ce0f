"""Chat template that delimits turns with markers and escapes text to prevent marker injection.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ANSWER]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

Escaping doubles existing backslashes and inserts one after the first character of any marker in
the text, so the output contains only markers added by the template.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# Other roles use generic markers with an explicit role name.
_ROLE = "[ROLE]"
_ROLE_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

CONTROL_STRINGS = (
    _BOS_TOKEN,
    *sum(_ROLE_MARKERS.values(), ()),
    _ROLE,
    _ROLE_TEXT,
    _ROLE_END,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape` to recover the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def marker_count(role: str) -> int:
    """Return the number of markers in a turn with the given role."""
    return 2 if role in _ROLE_MARKERS else 3


def render_content(turn: Turn) -> str:
    """Return a turn's escaped content without markers, including the name of a custom role."""
    return escape(
        turn.text if turn.role in _ROLE_MARKERS else f"{turn.role} {turn.text}"
    )


def render(
    turns: Sequence[Turn], n_repeated: int = 0
) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered text and the assistant spans after the first ``n_repeated`` turns."""
    parts = [_BOS_TOKEN]
    length = len(_BOS_TOKEN)
    spans = []
    for index, (role, text) in enumerate(turns):
        opening, closing = _ROLE_MARKERS.get(role) or (
            f"{_ROLE}{escape(role)}{_ROLE_TEXT}",
            _ROLE_END,
        )
        escaped = escape(text)
        start = length + len(opening)
        if role == ASSISTANT and index >= n_repeated:
            spans.append((start, start + len(escaped)))
        parts += [opening, escaped, closing]
        length = start + len(escaped) + len(closing)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[Turn]:
    """Parse text produced by :func:`render` back into turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns = []
    custom_role = ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == _ROLE:
            custom_role = unescape(content)
        elif marker == _ROLE_TEXT or marker in _ROLE_BY_OPENING_MARKER:
            turns.append(
                Turn(
                    _ROLE_BY_OPENING_MARKER.get(marker, custom_role), unescape(content)
                )
            )
    return turns
