"""Generate a small random dataset that is far dirtier and more skewed than real feeds.

All content is synthetic, including the corrupted lines and response bodies.
"""

import json
import random
from datetime import datetime, timedelta

_STEMS = [
    "NBAGAME",
    "INFLATION",
    "BTCDAY",
    "GOLDSOL",
    "CPI",
    "SENATE",
    "OSCAR",
    "RAIN",
    "nba",
    "MAYOR",
]
_CATEGORIES = [
    "Sports",
    "Sports",
    "Politics",
    "Climate",
    "Other",
    "sports",
    "Sports ",
    "",
    "Économie",
    None,
]
_STATUSES = [
    "open",
    "closed",
    "settled",
    "determined",
    "finalized",
    "settled",
    "Settled",
    "active",
    None,
]
_RESULTS = ["yes", "no", "yes", "no", "no", "", "YES", "void", None]
_EDGE_CASE_NUMBERS = [
    None,
    "n/a",
    "",
    "1,204",
    "56",
    "12.34565",
    0,
    100,
    120,
    -5,
    9.9999,
    12345678,
    {"v": 1},
    True,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-09",
    "2025-03-09 02:30:00",
    20250309,
]
_TITLES = [
    "Plain",
    "",
    " padded ",
    'a "quote", a comma',
    "back\\slash\\",
    "two\nlines\r\n",
    "🏆 é",
    "\\N",
    None,
    7,
]
_NOT_OBJECTS = ["[]", "{}", '"not found"', "17", "null", '[{"ticker": "M1"}]']
_MALFORMED_JSON = [
    "{'error': 'retry'}",
    "<html>timed out</html>",
    '{"ticker": "M1", "sta',
    '{"ticker": "M1"} x',
    '{"ticker": "M1", }',
    '{"ticker": "M1", "volume": NaN}',
]

# The first load time falls in New York's daylight saving time gap.
_FIRST_LOAD = datetime(2025, 3, 9, 2, 30)
_WATERMARK = datetime(2025, 4, 1)


class _ExchangeDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.events = [
            f"X{stem}{n:02d}-{i}" for stem in _STEMS for n in range(2) for i in range(4)
        ]
        days = [*range(12), *range(20, 26), 60, 61, 210, 300, 320]
        self.loads = [
            _FIRST_LOAD + timedelta(days=d, hours=h) for d in days for h in (0, 9)
        ]

    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def closing(self):
        timestamp = _FIRST_LOAD + timedelta(
            days=self.random.randint(-40, 200), hours=self.random.randint(0, 5)
        )
        suffix = self.random.choice(["Z", "Z", "+05:00", ".123456789Z"])
        return self.mostly(timestamp.isoformat() + suffix, _EDGE_CASE_TIMESTAMPS)

    def market(self, market_id):
        rng = self.random
        event = (
            "XNBACOMBO-ALL"
            if market_id % 3 == 0
            else self.events[market_id * 7 % len(self.events)]
        )
        bid = rng.randint(0, 98)
        document = {
            "ticker": self.mostly(
                f"M{market_id}", [None, f"m{market_id}", f"M{market_id} ", ""], 0.05
            ),
            "event_ticker": self.mostly(
                event, [None, "XNEVERLOADED-1", rng.choice(self.events)]
            ),
            "series_ticker": self.mostly(event.split("-")[0], [None, ""]),
            "title": rng.choice(_TITLES),
            "status": rng.choice(_STATUSES),
            "result": rng.choice(_RESULTS),
            "close_time": self.closing(),
            "open_time": self.closing(),
            "last_price": self.mostly(
                rng.choice([bid + 1, 3, 50, 97]), _EDGE_CASE_NUMBERS
            ),
            "previous_price": self.mostly(rng.randint(1, 99), _EDGE_CASE_NUMBERS),
            "yes_bid": self.mostly(bid, _EDGE_CASE_NUMBERS),
            "yes_ask": self.mostly(bid + 2, _EDGE_CASE_NUMBERS),
            "no_bid": 98 - bid,
            "no_ask": 100 - bid,
            "volume": self.mostly(
                10 ** rng.randint(0, 11), [0, -3, None, "7", 2.5, 10**19]
            ),
            "settlement_value": rng.choice([0, 100, None]),
            "legs": rng.choice([[], [{"of": 1}] * (1 + bid % 12), None]),
        }
        payload = {
            k: value
            for k, value in document.items()
            if value is not None or rng.random() < 0.5
        }
        floor = [market_id % 40, market_id % 7 + 0.5, str(market_id % 9), "n/a", None][
            bid % 5
        ]
        strikes = [
            *[{"kind": "greater", "floor": floor}] * 4,
            {"kind": "less"},
            "none",
            None,
        ]
        price_dollars = [f"{(bid + 1) / 100:.4f}", 0.5, "n/a"][bid % 3]
        return payload | {
            "strike": strikes[bid % 7],
            "last_price_dollars": price_dollars,
        }

    def event(self, ticker):
        return {
            "event_ticker": self.mostly(ticker, [None, ticker.lower()], 0.05),
            "series_ticker": self.mostly(ticker.split("-")[0], [None]),
            "category": self.random.choice(_CATEGORIES),
            "title": self.random.choice(_TITLES),
            "mutually_exclusive": self.mostly(
                True, [False, "TRUE", "n", 2, 0, "2", "unknown", None], 0.4
            ),
            "available_on_brokers": self.mostly(False, [1, "y", [], ""], 0.4),
            "status": self.random.choice(["open", "closed", "closed"]),
            "close_time": self.closing(),
        }

    def document(self, feed):
        if feed == "events":
            return self.event(self.random.choice(self.events))
        return self.market(self.random.randint(0, 520))

    def text(self, document):
        serialized = json.dumps(document, ensure_ascii=self.random.random() < 0.5)
        return self.mostly(serialized, _NOT_OBJECTS, 0.03)

    def stored(self, document, loaded_at=None):
        loaded_at = loaded_at or self.random.choice(self.loads)
        batch = self.mostly(
            loaded_at.isoformat(), ["second run", "Zweiter Lauf é"], 0.05
        )
        text = self.mostly(self.text(document), _MALFORMED_JSON, 0.01)
        reloaded_rows = [(self.random.choice(self.loads), batch, text)] * self.mostly(
            0, [1]
        )
        return [(loaded_at, batch, text)] * self.mostly(1, [2, 3]) + reloaded_rows

    def raw_markets(self):
        rng, rows = self.random, []
        for market_id in range(500):
            for _ in range(rng.choice([1, 1, 2, 3])):
                rows += self.stored(self.market(market_id))
        for _ in range(400):
            rows += self.stored(
                {**self.market(rng.randint(0, 9)), "ticker": rng.choice([None, "M3"])}
            )
        for market_id in range(600, 620):
            for loaded_at in self.loads[:30]:
                rows += self.stored(
                    {
                        **self.market(market_id),
                        "status": self.mostly("open", ["closed"]),
                    },
                    loaded_at,
                )
            rows += self.stored(
                {**self.market(market_id), "status": "settled"}, self.loads[-6]
            )
        for market_id in range(700, 790):
            overrides = {
                "event_ticker": f"XCUP-{market_id % 30}",
                "status": "settled",
                "result": rng.choice(["yes", "no"]),
            }
            rows += self.stored({**self.market(market_id), **overrides})
        rng.shuffle(rows)
        return rows

    def raw_events(self):
        tickers = [
            *self.events[5:] * 3,
            *["XNBACOMBO-ALL"] * 100,
            *(f"XCUP-{n}" for n in range(30)),
        ]
        return [row for ticker in tickers for row in self.stored(self.event(ticker))]

    def landing_lines(self):
        rows = []
        for file_no in range(16):
            feed = "trades" if file_no == 15 else ["events", "markets"][file_no % 2]
            landed_at = self.random.choice(
                [*self.loads, _FIRST_LOAD + timedelta(days=330, microseconds=120)]
            )
            for line_no in self.random.sample(
                range(1, 500), 120 if file_no == 5 else 12
            ):
                text = self.mostly(
                    self.text(self.document(feed)),
                    ["", " \t"],
                    1 if file_no == 4 else 0.1,
                )
                text = self.mostly(
                    text, _MALFORMED_JSON, 0.3 if file_no in (2, 3, 7) else 0
                )
                line = (f"{feed}_{file_no}.json.gz", line_no, feed, landed_at, text)
                rows += [line] * self.mostly(1, [2])
        return rows

    def load_history(self):
        load_times = [*self.loads[2:], *self.loads[:9], datetime(2020, 1, 1)]
        feeds = ["events", "markets", "trades"]
        history = [
            (
                f"old_{n}.json.gz",
                self.random.choice(feeds),
                loaded_at.isoformat(),
                loaded_at,
            )
            for n, loaded_at in enumerate(load_times)
        ]
        already_loaded = [
            ("events_0.json.gz", "events"),
            ("markets_3.json.gz", "markets"),
        ]
        return [
            *history,
            *((name, feed, "by hand", _WATERMARK) for name, feed in already_loaded),
        ]

    def page(self, feed, cursor):
        elements = [self.document(feed) for _ in range(self.random.randint(0, 9))]
        elements += self.mostly(
            [], [[None], [[]], [json.dumps(self.document(feed))]], 0.3
        )
        body = {
            feed: self.mostly(elements, [None, "none", {"status": "closed"}], 0.05),
            "cursor": cursor,
        }
        invalid_responses = [
            (None, None),
            (429, '{"error": 1}'),
            (200, "[]"),
            (200, None),
            (200, json.dumps(body)[:-2]),
        ]
        return self.mostly((200, json.dumps(body)), invalid_responses, 0.03)

    def api_pages(self):
        rng, rows = self.random, []
        for fetch_id in range(40):
            feed = rng.choice(["events", "markets", "markets", "series"])
            cursors = [
                None,
                *(f"c{n}" for n in range(40 if fetch_id == 0 else rng.randint(0, 5))),
            ]
            last_cursor = rng.choice(
                [None, "", None, "", "lost", cursors[-1], cursors[len(cursors) // 2]]
            )
            for cursor, next_cursor in zip(
                [*cursors, "stray", ""], [*cursors[1:], last_cursor, "c0", None]
            ):
                for _ in range(self.mostly(1, [0, 2], 0.1 if fetch_id else 0)):
                    fetched_at = _WATERMARK + timedelta(minutes=rng.randint(0, 2))
                    rows.append(
                        (
                            fetch_id,
                            feed,
                            fetched_at,
                            cursor,
                            *self.page(feed, next_cursor),
                        )
                    )
        return [
            (page_id, *row)
            for page_id, row in zip(rng.sample(range(-500, 500), len(rows)), rows)
        ]

    def metadata_updates(self):
        rng = self.random
        return [
            (
                update_id,
                rng.choice(["markets", "Markets", "events", "retired", "series"]),
                _WATERMARK + timedelta(days=rng.randint(0, 3)),
                rng.choice(self.loads),
                self.mostly(rng.randint(0, 99), [None], 0.05),
                rng.choice(["SUCCESS", "SUCCESS", "success", "FAILED", None]),
            )
            for update_id in rng.sample(range(100), 30)
        ]


def generate_messy_tables(seed):
    """Generate rows for every input table. The events feed has no watermark."""
    generator = _ExchangeDataGenerator(seed)
    return {
        "raw_markets": generator.raw_markets(),
        "raw_events": generator.raw_events(),
        "landing_lines": generator.landing_lines(),
        "load_history": generator.load_history(),
        "api_pages": generator.api_pages(),
        "metadata_updates": generator.metadata_updates(),
        "ingestion_metadata": [
            ("markets", _WATERMARK, _WATERMARK, 100, "FAILED"),
            ("retired", _WATERMARK, None, None, None),
            ("idle", _WATERMARK, _WATERMARK, 5, "SUCCESS"),
        ],
    }
