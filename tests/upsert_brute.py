"""Sequential order-table upsert in plain Python, as a check of the Spark job."""

from collections import Counter

COLS = ["order_id", "order_date", "ship_date", "sku", "description", "quantity", "batch",
        "best_before", "status"]


def _matches(t, s, null_safe):
    if null_safe:
        return all(t[k] == s[k] for k in ("order_id", "sku", "batch", "best_before"))
    return (all(t[k] is not None and t[k] == s[k] for k in ("order_id", "sku", "batch"))
            and t["best_before"] == s["best_before"])


def apply_reports(reports, null_safe=False):
    """``reports``: list of (report_date, report_path, rows as dicts). Returns the final
    rows and, per rejected report, the number of table rows it would match twice or more."""
    table = []
    rejected = {}
    for date, path, rows in sorted(reports, key=lambda r: (r[0], r[1])):
        if date is None:
            continue
        index = {}
        for i, s in enumerate(rows):
            index.setdefault((s["order_id"], s["sku"], s["batch"], s["best_before"]), []).append(i)
        hits = []
        ambiguous = 0
        for t in table:
            cand = [i for i in index.get((t["order_id"], t["sku"], t["batch"], t["best_before"]), [])
                    if _matches(t, rows[i], null_safe)]
            if len(cand) > 1:
                ambiguous += 1
            hits.append(cand[0] if cand else None)
        if ambiguous:
            rejected[path] = ambiguous
            continue
        used = set()
        for t, h in zip(table, hits):
            if h is not None:
                used.add(h)
                for c in ("ship_date", "status", "quantity"):
                    t[c] = rows[h][c]
        for i, s in enumerate(rows):
            if i not in used:
                table.append(dict(s))
    return Counter(tuple(r[c] for c in COLS) for r in table), rejected
