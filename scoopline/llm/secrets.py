"""Secrets in texts: fixed formats, and strings that a primed compressor can't explain.

Three formats are found by pattern alone: values assigned to names such as
``password``, cloud access keys and long hexadecimal strings. Beyond them, any
unbroken string with a sensitive word somewhere around it is a candidate, and so
are the lines that continue a key. Each is measured by how
many bytes it adds to a zstandard frame that already holds the surrounding text,
with a dictionary of common identifiers: names, paths and repeated phrases cost
little, random keys cost nearly their full length and are reported as ``novel``.
"""

from __future__ import annotations

import bisect
import functools
import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "novel"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

# Words that announce credentials. A string of at least 12 characters is a candidate with such a word within
# SURROUNDING characters on either side; a plain word or number only within REACH after it.
SENSITIVE = re.compile(r"(?:password|passwd|secret|token|api_?key|credential|private[_ ]?key|bearer|auth)",
                       re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
PLAIN = re.compile(r"[0-9]+|[-_=/+]*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[-_=/+]+(?:[A-Z]?[a-z]+|[A-Z]+))*[-_=/+]*")
# The next line of a key: it holds nothing else. Its last line may be short if the one before was full.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_=-]+)(?=[ \t]*(?:\r?\n|\Z))")
FULL_LINE = 40
REACH = 40
SURROUNDING = 400
# Added bytes per character; random base-64 text needs 0.75.
NOVELTY = 0.7

# Identifiers and phrases common around credentials in code; what they hold is not new.
IDENTIFIERS = """
password passwd secret token api_key apikey access_key private_key credential authorization bearer username
client_id client_secret session_id request response configuration environment variable parameter default
example placeholder changeme your_password_here your-api-key-here localhost database connection string
import export return function public static class const config.get os.environ process.env getenv
ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 http:// https:// www. .com .org .json .yaml
"""


@functools.lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    """A compressor primed with the identifier dictionary, once per Python process."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False, write_checksum=False)


def added_bytes(value: str, surrounding: str) -> int:
    """How many bytes ``value`` adds to the compressed ``surrounding`` text."""
    context = surrounding.encode("utf-8", "replace")
    compress = _compressor().compress
    return len(compress(context + value.encode("utf-8", "replace"))) - len(compress(context))


def _novel(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    starts, ends = [s for s, _ in words], [e for _, e in words]
    known = sorted(known)
    found: list[tuple[int, int]] = []
    passed = 0

    def is_known(start: int, end: int) -> bool:
        """Whether a fixed format covers a part; asked from left to right."""
        nonlocal passed
        while passed < len(known) and known[passed][1] <= start:
            passed += 1
        return passed < len(known) and known[passed][0] < end

    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if (found and start < found[-1][1]) or is_known(start, end):
            continue
        # The nearest words that end before the string and start after it.
        before, after = bisect.bisect_right(ends, start) - 1, bisect.bisect_left(starts, end)
        distance = start - ends[before] if before >= 0 else len(text)
        near = distance <= REACH or (not PLAIN.fullmatch(m[0]) and (
            distance <= SURROUNDING or (after < len(starts) and starts[after] - end <= SURROUNDING)))
        if not near or not _is_new(text, start, end):
            continue
        found.append((start, end))
        while (line := NEXT_LINE.match(text, end)) is not None:
            full = end - start >= FULL_LINE
            start, last = line.span(1)
            if is_known(start, last) or not (full if last - start < 12 else _is_new(text, start, last)):
                break
            end = last
            found.append((start, end))
    return found


def _is_new(text: str, start: int, end: int) -> bool:
    around = text[max(0, start - SURROUNDING):start] + text[end:end + SURROUNDING]
    return added_bytes(text[start:end], around) >= NOVELTY * (end - start)


def find_in_text(text: str | None) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, number of the kind, end), in order; a null text has none."""
    if not text:
        return []
    fixed = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    fixed += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    fixed += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(fixed + [(s, 3, e) for s, e in _novel(text, [(s, e) for s, _, e in fixed])])


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``documents`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``.
    Null and empty texts have no spans; repeated rows are answered each; other
    columns aren't read.
    """
    @F.pandas_udf("array<struct<start:bigint,kind:string,end:bigint>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in find_in_text(t)] for t in texts],
                         dtype=object)

    return documents.select("doc_id", find("text").alias("spans"))
