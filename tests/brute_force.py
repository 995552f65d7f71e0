"""Slow and obvious versions of what the library computes in parallel."""

import hashlib
import json
from collections import defaultdict
from datetime import timedelta


def digest(text):
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return None
    if isinstance(document, dict):
        return hashlib.sha256(json.dumps(document, sort_keys=True).encode()).hexdigest()
    return None


def compute_level_transitions(entries):
    """The (entry_id, level) of each change of level, from one pass over a log."""
    levels, moves = defaultdict(lambda: "ok"), []
    for entry in sorted(entries, key=lambda entry: entry["entry_id"]):
        size = entry["queue_size"]
        level = levels[entry["coordinator_id"]]
        high = max(entry["capacity"] * 4 // 5, 1)
        low = entry["capacity"] // 2
        if entry["op"] == "put" and size >= high:
            level = "hard"
        elif entry["op"] == "put" and size > low and level == "ok":
            level = "soft"
        elif entry["op"] == "get" and size <= low:
            level = "ok"
        if level != levels[entry["coordinator_id"]]:
            levels[entry["coordinator_id"]] = level
            moves.append((entry["entry_id"], level))
    return moves


def simulate_queue_outcomes(feed, capacity, pace, strategy):
    """By seq, the (outcome, settled_at, queue_size) of rows that are offered one by one."""
    minute = timedelta(minutes=1)
    outcomes = {}
    sizes = {}
    queues, next_ticks = defaultdict(list), {}

    def deliver(key, until):
        while queues[key] and (until is None or next_ticks[key] <= until):
            outcomes.update(
                dict.fromkeys(queues[key][:pace], ("delivered", next_ticks[key]))
            )
            queues[key], next_ticks[key] = queues[key][pace:], next_ticks[key] + minute

    for (at, seq), row in sorted(
        {(it["received_at"], it["seq"]): it for it in feed}.items()
    ):
        key = row["provider"], row["symbol"] and row["symbol"].upper()
        deliver(key, at)
        next_ticks[key] = at.replace(second=0, microsecond=0) + minute
        queues[key].append(seq)
        if len(queues[key]) > capacity:
            place, outcome = (-1, "refused") if strategy == "error" else (0, "dropped")
            outcomes[queues[key].pop(place)] = outcome, at
        sizes[seq] = len(queues[key])
    for key in queues:
        deliver(key, None)
    return {seq: (*outcome, sizes[seq]) for seq, outcome in outcomes.items()}
