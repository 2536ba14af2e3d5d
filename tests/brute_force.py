"""Brute-force Python reference implementations for jobs that plain SQL cannot express."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, permutations

from cartwright.sources.schema import (
    CUSTOMER,
    DATED,
    FEEDS,
    IMPORT_LINE,
    ORDER_STATUSES,
    PRODUCT,
    STORE,
)
from tests.support import Tables, utc


def split_record(text: str | None) -> list[str | None] | None:
    """Parse a CSV record character by character. Return None for null input or invalid quoting."""
    if text is None:
        return None
    fields, field, state = [], None, "start"
    for char in text:
        if state == "quoted":
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == ",":
            fields.append(field)
            field, state = None, "start"
        elif char == '"' and state != "bare":
            field = "" if state == "start" else field + '"'
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            field, state = (field or "") + char, "bare"
    return None if state == "quoted" else [*fields, field]


def _parse_id(text: str) -> int | None:
    return (
        int(text) if text.isascii() and text.isdigit() and int(text) < 2**63 else None
    )


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", text, re.ASCII
    ):
        return None
    try:
        parsed = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None
    return parsed if abs(parsed.utcoffset()) <= timedelta(hours=18) else None


def _iter_import_records(tables: Tables, target: str) -> Iterable[tuple[int, list]]:
    for line_id, table, _, text in sorted(tables[IMPORT_LINE]):
        if table == target:
            yield line_id, split_record(text) or []


def import_customers(tables: Tables) -> list[tuple]:
    existing_ids = {row[0] for row in tables[CUSTOMER]}
    result = []
    for line_id, fields in _iter_import_records(tables, "customer"):
        values = [None] * 5
        if len(fields) not in (4, 5):
            outcome = "malformed"
        elif None in fields:
            outcome = "missing"
        else:
            key = _parse_id(fields[0])
            created_at = (
                _parse_timestamp(fields[4]) if fields[4:] else utc("2026-01-15")
            )
            if key is None or created_at is None:
                outcome = "bad_type"
            elif key in existing_ids:
                outcome = "duplicate_key"
            else:
                outcome = "loaded"
                values = [key, *fields[1:4], created_at]
                existing_ids.add(key)
        result.append((line_id, outcome, *values))
    return result


def import_products(tables: Tables) -> list[tuple]:
    before = {row[0]: row for row in tables[PRODUCT]}
    after = dict(before)
    for _, fields in _iter_import_records(tables, "product"):
        if len(fields) != 4 or None in fields or (key := _parse_id(fields[0])) is None:
            continue
        if (
            re.fullmatch(r"\d+(\.\d+)?", fields[3], re.ASCII)
            and Decimal(fields[3]) < 10**11
        ):
            price = Decimal(fields[3]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if price < 10**10:
                after[key] = (key, fields[1], fields[2], price)
    actions = {
        key: "unchanged" if after[key] == row else "updated"
        for key, row in before.items()
    }
    return [(*row, actions.get(key, "inserted")) for key, row in after.items()]


def append_batches(tables: Tables) -> tuple[list[tuple], Tables]:
    """Append valid staged batches and return the per-batch results and the final store tables."""
    store = {table: list(tables.get(table, [])) for table in STORE}
    results = []
    for batch_id in sorted({row[1] for staged in FEEDS for row in tables[staged]}):
        for staged, table in FEEDS.items():
            batch = [row[3:] for row in tables[staged] if row[1] == batch_id]
            keys = {parent: {row[0] for row in rows} for parent, rows in store.items()}
            is_valid = len({row[0] for row in batch} - keys[table]) == len(
                batch
            ) and all(
                None not in row.values()
                and min(row.get("total_amount", 0), row.get("unit_price", 0)) >= 0
                and row.get("quantity", 1) >= 1
                and row.get("status", "PAID") in ORDER_STATUSES
                and all(
                    row[column] in keys[parent]
                    for column, parent in table.parents.items()
                )
                for row in (dict(zip(table.columns, values)) for values in batch)
            )
            if is_valid:
                store[table] += batch
            if batch:
                results.append(
                    (staged.name, batch_id, len(batch), is_valid, len(store[table]))
                )
    return results, store


def profile(tables: Tables) -> list[tuple]:
    def format_value(value: object) -> str:
        return (
            f"{value:%Y-%m-%d %H:%M:%S.%f}"
            if isinstance(value, datetime)
            else str(value)
        )

    result = []
    for table in STORE + DATED:
        rows = tables.get(table, [])
        for index, column in enumerate(table.columns):
            values = [row[index] for row in rows if row[index] is not None]
            counts = len(rows), len(rows) - len(values), len(set(values))
            min_max = (
                (format_value(min(values)), format_value(max(values)))
                if values
                else (None, None)
            )
            result.append((table.export_name, column, *counts, *min_max))
    return result


def lowest_connected(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def linked_accounts(customers: Sequence[tuple]) -> list[tuple]:
    normalized = {
        row[0]: [text.strip(" ").lower() for text in row[1:4]] for row in customers
    }
    edges = [
        (src, dst)
        for (src, (name, email, city)), (dst, dst_fields) in combinations(
            normalized.items(), 2
        )
        if (email and email == dst_fields[1])
        or (name and city and [name, city] == dst_fields[::2])
    ]
    components = lowest_connected(normalized, edges)
    sizes = Counter(components.values())
    return [
        (account, component, sizes[component])
        for account, component in components.items()
    ]


def count_cooccurrences(order_items: Iterable[tuple[int, int]]) -> dict[int, Counter]:
    """Count the orders in which each pair of products co-occurs."""
    baskets = defaultdict(set)
    weights = defaultdict(Counter)
    for order_id, product_id in order_items:
        baskets[order_id].add(product_id)
    for basket in baskets.values():
        for src, dst in permutations(basket, 2):
            weights[src][dst] += 1
    return weights


def page_rank(weights: dict[int, Counter], iterations: int = 20) -> dict[int, float]:
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        contribs = {
            product: scores[product] / links.total()
            for product, links in weights.items()
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85 * sum(contribs[p] * n for p, n in links.items())
            for product, links in weights.items()
        }
    return scores
