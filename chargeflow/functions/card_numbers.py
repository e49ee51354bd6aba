"""Replace charging-card numbers inside JSON texts by pseudonyms.

Cards appear under several keys and at any depth, so no fixed schema reaches them all and
built-in expressions can't rewrite them. The text is changed only where a card number stands.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa

#: Keys that hold a card number, without underscores and in lower case.
CARD_KEYS = {"idtag", "parentidtag"}

# A string of a valid JSON text. One that a colon follows is a key.
_STRING = re.compile(r'"((?:[^"\\]|\\.)*)"(\s*:\s*)?', re.DOTALL)
_value = json.JSONDecoder().scan_once


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def pseudonym(secret: bytes, card: str) -> str:
    """Equal for card numbers that differ only in case and surrounding white space; upper-case hexadecimal."""
    return hmac.new(secret, card.strip().upper().encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32].upper()


def without_card_numbers(body: str | None, replace: Callable[[str], str]) -> str | None:
    """A JSON object with all card numbers replaced; None if ``body`` is anything else."""
    if body is None:
        return None
    try:
        if not isinstance(json.loads(body, parse_constant=_no_constant), dict):
            return None
    except (ValueError, RecursionError):
        return None
    parts, done, at = [], 0, 0
    while found := _STRING.search(body, at):
        at = found.end()
        if found[2] is None:
            continue
        key = json.loads(f'"{found[1]}"') if "\\" in found[1] else found[1]
        if key.replace("_", "").lower() not in CARD_KEYS:
            continue
        value, end = _value(body, at)
        if value is not None:
            card = value if isinstance(value, str) else body[at:end]
            parts += [body[done:at], json.dumps(replace(card))]
            done = at = end
    return "".join(parts) + body[done:]


def replace_cards(secret: bytes, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that rewrites the JSON texts in ``column``."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = pa.array([without_card_numbers(b, lambda card: pseudonym(secret, card)) for b in batch[column].to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index(column), column, bodies)

    return rewrite
