"""A chat template that escapes control strings to prevent injection, and a visitor that renders content parts with it."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# For any other role, the first two markers enclose the role name and the third ends the turn.
ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
TRAINED_ROLE = "assistant"

_ALL_MARKERS = (
    *(marker for markers in TURN_MARKERS.values() for marker in markers),
    *ROLE_MARKERS,
)
CONTROL_STRINGS = (*_ALL_MARKERS, *PLACEHOLDERS.values())

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_TURN_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _ALL_MARKERS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_MARKER_TO_ROLE = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash, and insert a backslash after the first character of every control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse ``escape``, returning the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn. Attachments appear as their placeholders."""
    fields = iter(_TURN_MARKER_PATTERN.split(formatted)[1:])
    for opening, content in zip(fields, fields):
        role = _MARKER_TO_ROLE.get(opening)
        if role is None:
            role = unescape(content)
            _ = next(fields)
            content = next(fields)
        yield role, unescape(content)
        next(fields), next(fields)


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Token costs of attachments in a model's encoders. ``unmeasured_tokens`` applies when the size is unknown."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    unmeasured_tokens: int = 256


class ChatRenderer:
    """Visitor that renders the parts of consecutive turns as formatted text.

    It also records the ``loss_spans`` (in code points) covering the trained role's text, the
    ``attachments`` in placeholder order, the escaped text in ``prose`` and the number of turn markers.
    """

    def __init__(self, attachment_config: AttachmentTokenConfig):
        self._expansion = attachment_config
        self._chunks: list[str] = []
        self.n_turns = self.n_chars = self.n_marks = 0
        self.prose: list[str] = []
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        """The formatted text of the turns rendered so far."""
        return "".join(self._chunks)

    def visit_turn(self, role: str, parts: Sequence[Mapping | None]) -> None:
        """Append a turn. Parts without a known attachment type are treated as text, and null parts are skipped."""
        if role in TURN_MARKERS:
            opening, closing = TURN_MARKERS[role]
        else:
            self._mark(ROLE_MARKERS[0])
            self.visit_text(role, trained=False)
            opening, closing = ROLE_MARKERS[1:]
        self._mark(opening)
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        # Concatenate adjacent text parts before escaping, since a control string could span them.
        for visit, group in groupby(
            filter(None, parts), key=lambda part: visitors.get(part.get("type"))
        ):
            if visit is None:
                self.visit_text(
                    "".join(part.get("text") or "" for part in group),
                    trained=role == TRAINED_ROLE,
                )
            else:
                for part in group:
                    visit(part)
        self._mark(closing)
        self.n_turns += 1

    def visit_text(self, text: str, trained: bool) -> None:
        """Append escaped text, recording a loss span for it if ``trained`` is true."""
        start = self.n_chars
        self.prose.append(escape(text))
        self._append(self.prose[-1])
        if trained and text:
            self.loss_spans.append({"start": start, "stop": self.n_chars})

    def visit_image(self, part: Mapping) -> None:
        """Append an image placeholder, counting one token per patch based on ``width`` and ``height``."""
        patch_counts = (
            math.ceil(_get_attachment_size(part, dim) / self._expansion.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, math.prod(patch_counts))

    def visit_audio(self, part: Mapping) -> None:
        """Append an audio placeholder, with a token count proportional to ``seconds``."""
        self._attach(
            part,
            math.ceil(
                _get_attachment_size(part, "seconds")
                * self._expansion.tokens_per_second
            ),
        )

    def visit_document(self, part: Mapping) -> None:
        """Append a document placeholder, with a token count proportional to ``pages``."""
        self._attach(
            part,
            math.ceil(
                _get_attachment_size(part, "pages") * self._expansion.tokens_per_page
            ),
        )

    def _attach(self, part: Mapping, n_tokens: int) -> None:
        reference = {
            "type": part["type"],
            "uri": part.get("uri"),
            "position": self.n_chars,
        }
        self.attachments.append(
            {**reference, "n_tokens": n_tokens or self._expansion.unmeasured_tokens}
        )
        self._append(PLACEHOLDERS[part["type"]])

    def _mark(self, marker: str) -> None:
        self.n_marks += 1
        self._append(marker)

    def _append(self, chunk: str) -> None:
        self._chunks.append(chunk)
        self.n_chars += len(chunk)


def _get_attachment_size(part: Mapping, field_name: str) -> float:
    """Return a size field of an attachment, or 0 if it is missing or out of range."""
    value = part.get(field_name) or 0
    return value if 0 < value < 2**31 else 0
