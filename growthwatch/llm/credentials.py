"""Detect and redact credentials, including multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong detectors match
high-confidence patterns that are reported on their own. Weak detectors match patterns that are common
in harmless text, such as a user name, a host or a high-entropy token; these are reported only if an
interval join finds a complementary part nearby and in the same scope. A scope ends at a blank line or
a `[section]` header.

Scopes never span documents, so the scan needs no shuffle. A vectorized RE2 prefilter determines which
detectors can match each text in a chunk, so most texts skip the detailed scan.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from growthwatch.llm.documents import drop_null_ids, select_texts, with_text
from growthwatch.llm.tasks import apply_to_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum number of characters between two linked parts of a credential.
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part.

    The pattern must be valid in both `re` and RE2. Its only capture group is the value, which must
    pass `accepts`. For strong detectors, the reported span includes any matched prefix, such as `token = `.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    accepts: Callable[[str], bool] = bool


def _has_high_entropy(word: str) -> bool:
    entropy = -sum(
        n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()
    )
    return entropy >= 3.5 and all(
        re.search(char_class, word) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_HOST = r"[a-z0-9][a-z0-9.-]*[a-z0-9](?::[0-9]+)?"
_SERVICES = "postgres|postgresql|mysql|mariadb|sqlserver|mongodb|mongodb[+]srv|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?"
_PASSWORD_KEYS = "password|passwd|passphrase|pass|pwd|pin"
_ACCOUNT_KEYS = "user|user_?name|user_?id|uid|login|client_?id|app_?id|account_?(?:id|sid|name)|key_?id"

# When weak candidates overlap, the earlier detector takes precedence.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        is_strong=True,
        accepts=lambda value: len(value) >= 6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", is_strong=True),
    Detector("hex", SECRET, r"([0-9a-f]{24,})", is_strong=True),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    Detector("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@"),
    Detector("url_host", ENDPOINT, rf"(?i)://[^\s/@]+@({_HOST})"),
    Detector("service_host", ENDPOINT, rf"(?i)\b(?:{_SERVICES})://({_HOST})"),
    Detector("api_host", ENDPOINT, rf"(?i)https?://(api[.-]{_HOST})"),
    Detector(
        "named_host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host|hostname|server|endpoint|url){_ASSIGNMENT}(?:https?://)?({_HOST})",
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:{_ACCOUNT_KEYS}){_ASSIGNMENT}([a-z0-9][a-z0-9_.@-]+[a-z0-9])",
    ),
    Detector(
        "short_password",
        SECRET,
        rf"""(?i)(?:\b|_)(?:{_PASSWORD_KEYS}){_ASSIGNMENT}([^\s"',;\[]{{3,}})""",
    ),
    Detector(
        "random_word",
        SECRET,
        r"([A-Za-z0-9+/_-]{20,}={0,2})",
        accepts=_has_high_entropy,
    ),
)


class CredentialPart(NamedTuple):
    """A detected span in code points, with an exclusive end. Linked parts share a `credential` id."""

    kind: str
    role: str
    start: int
    end: int
    value_start: int
    is_strong: bool
    credential: int


_PARTS_TYPE = "array<struct<kind string, role string, start int, end int, value_start int, is_strong boolean, credential int>>"
_PART_ARROW_TYPE = pa.struct(
    zip(
        CredentialPart._fields,
        [*[pa.string()] * 2, *[pa.int32()] * 3, pa.bool_(), pa.int32()],
    )
)
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")


def _overlaps_any(lows: np.ndarray, highs: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return whether each range `[low, high]` overlaps any span, endpoints included (an interval semi-join)."""
    num_started = np.searchsorted(np.sort(spans[:, 0]), highs, "right")
    return num_started > np.searchsorted(np.sort(spans[:, 1]), lows, "left")


def _candidates(text: str, detectors: Sequence[Detector]) -> np.ndarray:
    """Return candidate rows of (value start, value end, detector index, match start), sorted by value start."""
    candidates = np.empty((0, 4), np.int64)
    for detector_idx, detector in enumerate(detectors):
        matches = (
            match
            for match in re.finditer(detector.pattern, text, re.ASCII)
            if detector.accepts(match[1])
        )
        spans = np.array(
            [(*match.span(1), detector_idx, match.start()) for match in matches],
            np.int64,
        ).reshape(-1, 4)
        if not detector.is_strong:
            spans = spans[~_overlaps_any(spans[:, 0] + 1, spans[:, 1] - 1, candidates)]
        candidates = np.concatenate([candidates, spans])
    return candidates[candidates[:, 0].argsort(kind="stable")]


def _find_credential_parts(
    text: str, detectors: Sequence[Detector], reach: int
) -> list[CredentialPart]:
    spans = _candidates(text, detectors)
    if not len(spans):
        return []
    bounds = np.array(
        [0, *(match.end() for match in _SCOPE_BREAK.finditer(text)), len(text) + 1]
    )
    scopes = np.searchsorted(bounds, spans[:, 0], "right") - 1
    lows = np.maximum(spans[:, 0] - reach, bounds[scopes])
    highs = np.minimum(spans[:, 1] + reach, bounds[scopes + 1] - 1)
    is_secret = np.array([detector.role == SECRET for detector in detectors])[
        spans[:, 2]
    ]
    # A secret is complemented by a nearby identifier or endpoint, and vice versa.
    has_complement = np.where(
        is_secret,
        _overlaps_any(lows, highs, spans[~is_secret]),
        _overlaps_any(lows, highs, spans[is_secret]),
    )
    parts, credential_id, max_end = [], 0, -1
    for (value_start, end, detector_idx, match_start), low, is_linked in zip(
        spans.tolist(), lows, has_complement
    ):
        detector = detectors[detector_idx]
        if detector.is_strong or is_linked:
            credential_id = credential_id + int(max_end < low)
            max_end = max(max_end, end)
            start = match_start if detector.is_strong else value_start
            parts.append(
                CredentialPart(
                    detector.kind,
                    detector.role,
                    start,
                    end,
                    value_start,
                    detector.is_strong,
                    credential_id,
                )
            )
    return sorted(parts, key=attrgetter("start"))


def _scan(
    texts: pa.Array, detectors: Sequence[Detector], reach: int, errors: str = "replace"
) -> list[list[CredentialPart]]:
    may_match = np.array(
        [pc.match_substring_regex(texts, detector.pattern) for detector in detectors]
    ).T
    parts: list[list[CredentialPart]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(may_match.any(axis=1)):
        matching_detectors = [
            detector
            for detector, is_match in zip(detectors, may_match[row])
            if is_match
        ]
        parts[row] = _find_credential_parts(
            texts[row].as_py().decode(errors=errors), matching_detectors, reach
        )
    return parts


def _redact_text(text: pa.Scalar, parts: list[CredentialPart], placeholder: str) -> str:
    decoded = text.as_py().decode(errors="replace")
    segments = []
    position = 0
    for part in sorted(parts, key=attrgetter("value_start")):
        if part.value_start > position or not segments:
            segments.append(decoded[position : part.value_start])
        position = max(position, part.end)
    return placeholder.join([*segments, decoded[position:]])


def _mask_text(text: bytes, parts: list[CredentialPart]) -> bytes:
    characters = list(text.decode(errors="surrogateescape"))
    for i in {i for part in parts for i in range(part.value_start, part.end)}:
        characters[i] = "*" * len(characters[i].encode(errors="surrogateescape"))
    return "".join(characters).encode(errors="surrogateescape")


def mask_credentials(
    text: Column | str,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> Column:
    """Return the text as binary with each byte of a detected value replaced by `*`, preserving byte offsets."""

    def mask(texts: pa.Array) -> pa.Array:
        scanned = zip(
            texts.to_pylist(), _scan(texts, detectors, reach, errors="surrogateescape")
        )
        return pa.array(
            [_mask_text(text, parts) if parts else text for text, parts in scanned],
            pa.binary(),
        )

    return apply_to_texts(mask, text, "binary")


def credential_parts(
    text: Column | str,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> Column:
    """Return an array of the text's `CredentialPart`s, sorted by start, then value start, then detector order.

    Each detector yields its leftmost non-overlapping matches. Strong parts may overlap each
    other; a weak value that overlaps an earlier detector's is dropped. A null text has no parts.
    """
    return apply_to_texts(
        lambda texts: pa.array(
            _scan(texts, detectors, reach), pa.list_(_PART_ARROW_TYPE)
        ),
        text,
        _PARTS_TYPE,
    )


def scan_credentials(
    documents: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id` and `parts`, which locate credentials without exposing their values.

    Clean, empty and null texts get an empty array. Duplicate rows are preserved.
    """
    parts = credential_parts("text", detectors=detectors, reach=reach)
    return select_texts(documents).select("doc_id", parts.alias("parts"))


def redact_credentials(
    documents: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each detected value, or run of overlapping values, with `placeholder`, leaving other text unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan(texts, detectors, reach))
        return pa.array(
            [
                _redact_text(text, parts, placeholder) if parts else None
                for text, parts in scanned
            ],
            pa.string(),
        )

    return with_text(drop_null_ids(documents), apply_to_texts(redact, "text", "string"))
