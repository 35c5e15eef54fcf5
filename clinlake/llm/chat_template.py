"""A chat template that losslessly round-trips arbitrary message content."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Control tokens used by common chat models. These must be escaped in message text to prevent token injection.
COMMON_CONTROL_TOKENS = (
    "<|",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


class ChatTemplate:
    """Renders each turn as ``start + role + separator + text + end``.

    Roles and text are escaped by doubling backslashes and inserting one after each control token's first character.
    """

    def __init__(
        self,
        start: str = "<|im_start|>",
        separator: str = "<|im_sep|>",
        end: str = "<|im_end|>",
        control_tokens: Sequence[str] = COMMON_CONTROL_TOKENS,
    ):
        markers = (start, separator, end)
        if any(
            len(token) < 2 or "\\" in token for token in (*markers, *control_tokens)
        ):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        if any(other[0] in marker[1:] for marker in markers for other in markers):
            raise ValueError(
                "The first character of a marker must not occur later in any marker"
            )
        self.start, self.separator, self.end = markers
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*markers, *control_tokens)
        )
        self._unsafe = re.compile("|".join([r"\\", *token_patterns]))
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as ``(prefix, escaped_text, suffix)``."""
        return (
            self.start + self.escape(role) + self.separator,
            self.escape(text),
            self.end,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for match in self._turn.finditer(formatted):
            yield self.unescape(match[1]), self.unescape(match[2])
