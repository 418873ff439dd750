"""Render messages as training text and parse that text back into messages."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

ASSISTANT = "assistant"

_ESCAPE = "\\"


class Message(NamedTuple):
    """A chat message with its sender's role and text."""

    role: str
    text: str


class ChatTemplate:
    """Formats each message as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Within roles and text, backslashes are doubled, and markers and ``reserved`` strings are escaped
    with a backslash after their first character. This is reversible and prevents a message from
    injecting a turn. No control string's first character may occur later in any control string.
    """

    def __init__(
        self,
        turn_start: str = "<s>",
        role_end: str = "[SAYS]",
        turn_end: str = "</s>",
        reserved: Sequence[str] = ("[INST]", "[/INST]"),
    ) -> None:
        self._markers = (turn_start, role_end, turn_end)
        controls = (*self._markers, *reserved)
        first_chars = {text[:1] for text in controls}
        suffixes = [text[1:] for text in controls]
        if (
            not all(suffixes)
            or _ESCAPE in "".join(controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                f"these control strings cannot be escaped reversibly: {controls}"
            )
        # Escape backslashes first so that those inserted into control strings are not doubled.
        self._escapes = {_ESCAPE: 2 * _ESCAPE} | {
            c: c[0] + _ESCAPE + c[1:] for c in controls
        }
        self._turn = re.compile("(.*?)".join(map(re.escape, self._markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        for raw, escaped in self._escapes.items():
            text = text.replace(raw, escaped)
        return text

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return _ESCAPE.join(
            part.replace(_ESCAPE, "") for part in text.split(2 * _ESCAPE)
        )

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the code point spans of the assistant's text."""
        turn_start, role_end, turn_end = self._markers
        parts, loss_spans, length = [], [], 0
        for role, text in messages:
            header = turn_start + self.escape(role) + role_end
            body = self.escape(text)
            start = length + len(header)
            if role == ASSISTANT:
                loss_spans.append((start, start + len(body)))
            parts += [header, body, turn_end]
            length = start + len(body) + len(turn_end)
        return "".join(parts), loss_spans

    def parse(self, rendered: str) -> list[Message]:
        """Parse text produced by ``render`` back into messages."""
        messages, position = [], 0
        while position < len(rendered):
            if not (turn := self._turn.match(rendered, position)):
                raise ValueError(f"no whole turn starts at character {position}")
            messages.append(Message(*map(self.unescape, turn.groups())))
            position = turn.end()
        return messages
