"""Plain-Python helpers for tests: writing FITS-style headers and parsing
them card by card, independently of the Spark implementation."""

from __future__ import annotations

import gzip

CARD = 80
BLOCK = 2880


def card(key: str, value: str | None = None, comment: str | None = None) -> str:
    """One 80-character card; ``value`` is written as given (quote strings yourself)."""
    if value is None:
        text = key.ljust(8) + ("  " + comment if comment else "")
    else:
        text = key.ljust(8) + "= " + value.rjust(20)
        if comment:
            text += " / " + comment
    return text.ljust(CARD)[:CARD]


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''").ljust(8) + "'"


def header_bytes(cards: list[str], end: bool = True, pixels: bytes = bytes(range(128, 256)) * 8
                 ) -> bytes:
    body = "".join(c.ljust(CARD)[:CARD] for c in cards)
    if end:
        body += "END".ljust(CARD)
    pad = (-len(body)) % BLOCK
    return (body + " " * pad).encode("latin-1") + pixels


def gzipped(data: bytes) -> bytes:
    return gzip.compress(data)


def parse(content: bytes, max_blocks: int = 100):
    """Plain-Python parse: (reason, header dict, n_cards, keys) following the
    documented rules, written as a simple loop."""
    if len(content) == 0:
        return "empty", None, None, None
    if content[:2] == b"\x1f\x8b":
        return "gzip", None, None, None
    text = content[: max_blocks * BLOCK].decode("latin-1")
    cards = [text[i:i + CARD] for i in range(0, len(text) - CARD + 1, CARD)]
    end = None
    for i, c in enumerate(cards):
        if c[:8].strip() == "END":
            end = i
            break
    if end is None:
        return "no_end", None, None, None
    header, keys = {}, []
    for c in cards[:end]:
        key = c[:8].strip()
        if key:
            keys.append(key)
        if key in ("COMMENT", "HISTORY", ""):
            continue
        value = None
        if c[8:10] == "= ":
            raw = c[10:]
            stripped = raw.lstrip()
            if stripped.startswith("'"):
                out, i = [], 1
                while i < len(stripped):
                    ch = stripped[i]
                    if ch == "'":
                        if i + 1 < len(stripped) and stripped[i + 1] == "'":
                            out.append("'")
                            i += 2
                            continue
                        break
                    out.append(ch)
                    i += 1
                value = "".join(out).rstrip()
            else:
                value = (" " + raw).split(" /")[0].strip()
            if value == "":
                value = None
        if key not in header:
            header[key] = value
    return None, header, end, keys
