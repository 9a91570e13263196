"""The per-user session state function against a brute-force sessionisation."""

import random

import pandas as pd

from starmart.streaming.jobs import INACTIVITY_GAP_MS, session_state_update


class FakeState:
    """Stands in for Spark's group state between calls."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def brute_sessions(points):
    out = []
    for ts, play in sorted(points):
        if out and ts - out[-1][1] <= INACTIVITY_GAP_MS:
            s, _, n, p = out[-1]
            out[-1] = (s, ts, n + 1, p + play)
        else:
            out.append((ts, ts, 1, play))
    return out


def run(batches):
    state = FakeState()
    result = None
    for batch in batches:
        chunks = [pd.DataFrame({"ts": [t for t, _ in part], "is_play": [p for _, p in part]})
                  for part in (batch[: len(batch) // 2], batch[len(batch) // 2:])]
        result = next(session_state_update((7,), iter(chunks), state))
    return [tuple(r) for r in result[["session_start_ms", "session_end_ms", "events", "plays"]]
            .itertuples(index=False)]


def test_late_row_bridges_two_sessions():
    gap = INACTIVITY_GAP_MS
    first = [(0, 1), (gap, 0)]
    second = [(3 * gap, 1)]
    bridge = [(2 * gap, 1)]
    assert run([first, second]) == [(0, gap, 2, 1), (3 * gap, 3 * gap, 1, 1)]
    assert run([first, second, bridge]) == [(0, 3 * gap, 4, 3)]


def test_random_arrival_orders_match_brute_force():
    rng = random.Random(5)
    for _ in range(30):
        points = [(rng.randrange(0, 20 * INACTIVITY_GAP_MS), rng.randrange(2)) for _ in range(60)]
        rng.shuffle(points)
        cuts = sorted(rng.sample(range(1, 60), 3))
        batches = [points[a:b] for a, b in zip([0] + cuts, cuts + [60])]
        assert run(batches) == brute_sessions(points)
