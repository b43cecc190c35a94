"""A small data folder, made up for the tests, in which nearly everything that can be odd is.

Times straddle the epoch, tie, and fall on window edges. One transaction, one block, one address and one
relay each hold a large share of their rows. Spends and blocks form long chains, forks and cycles. Any
column that may be null sometimes is, and some payloads are corrupted on purpose.
"""

import json
import math
import random
from pathlib import Path

from coinwake.sources.tables import TABLE_SCHEMAS
from tests.support import (
    Folder,
    timestamp_at,
    make_block_record,
    make_block_link,
    message,
    make_tx_output,
    record,
    make_tx_input,
    make_transaction_json,
)

EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5, 1e15]
EDGE_CASE_AMOUNTS += [
    value
    for bound in (1.0, 10.0, 50.0, 100.0, 1000.0)
    for value in (bound, math.nextafter(bound, 0))
]

HOT_INDEX, HOT_BLOCK = 7, "block-3"
FILES_PER_TABLE = 3


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, chance=0.08):
        return (
            self.pick(*(edge_cases or [None]))
            if self.random.random() < chance
            else default
        )

    def seconds(self) -> float:
        return self.random.randrange(-60, 60) * 20 + self.mostly(
            0, 1e-6, -1e-6, 9.999999, 3, chance=0.4
        )

    def index(self) -> int | None:
        return self.mostly(
            self.mostly(self.random.randrange(-5, 200), HOT_INDEX, chance=0.25),
            chance=0.03,
        )

    def block_hash(self) -> str | None:
        block_hash = self.mostly(
            f"block-{self.random.randrange(45)}", HOT_BLOCK, chance=0.4
        )
        return self.mostly(block_hash, None, "", "BLOCK-3", chance=0.06)

    def amount(self) -> float | None:
        return self.mostly(
            self.random.lognormvariate(2, 2.5), *EDGE_CASE_AMOUNTS, chance=0.25
        )

    def address(self) -> str | None:
        address = self.mostly(f"addr-{self.random.randrange(250)}", "hub", chance=0.15)
        return self.mostly(address, None, "null", "", "Hub", "é", "\U0001f4b0", "￮")

    def some(self, factory) -> list | None:
        return self.mostly(
            [
                self.mostly(factory(), chance=0.03)
                for _ in range(self.pick(0, 1, 1, 1, 2, 4))
            ],
            chance=0.03,
        )

    def input(self) -> dict:
        tx_input = make_tx_input(
            self.index(), self.mostly(self.pick(0, 1)), self.address(), self.amount()
        )
        return tx_input | {"prev_out": self.mostly(tx_input["prev_out"], chance=0.03)}

    def tx_records(self) -> list[dict]:
        rows = []
        for i in range(500):
            tx_index = self.index()
            fields = {
                "tx_index": tx_index,
                "tx_hash": self.mostly(
                    f"hash-{tx_index}", None, "", f"HASH-{tx_index}", "100% ü"
                ),
                "relayed_by": self.mostly(
                    self.pick("hot", "hot", "a", "b"), None, "", "HOT", " hot"
                ),
                "tx_size": self.mostly(self.random.randrange(100, 900), None, 0, -1),
                "fees": self.mostly(
                    self.random.randrange(9000) / 2e8,
                    None,
                    math.nan,
                    math.inf,
                    -1.0,
                    3e7,
                ),
                "vin_sz": self.mostly(1, None, -1),
                "inputs": self.some(self.input),
                "outs": self.some(
                    lambda: make_tx_output(
                        self.address(),
                        self.amount(),
                        0,
                        self.mostly(self.pick(0, 1, 2)),
                    )
                ),
            }
            rows.append(record(3 * i - 40, self.seconds(), self.amount(), **fields))
        # Add an 80-transaction spend chain that starts with a large amount, and a three-node cycle with a tail.
        parents = {1000 + step: 999 + step for step in range(80)} | {
            2000: 2002,
            2001: 2000,
            2002: 2001,
            2003: 2002,
        }
        for tx_index, parent in parents.items():
            amount = 5000.0 if tx_index == 1000 else 2.0
            rows.append(
                record(
                    5000 + tx_index,
                    tx_index * 10,
                    amount,
                    tx_index=tx_index,
                    inputs=[make_tx_input(parent)],
                )
            )
        return rows

    def block_links(self) -> list[dict]:
        rows = [
            make_block_link(self.block_hash(), self.index(), self.seconds())
            for _ in range(500)
        ]
        return (
            rows
            + rows[:20]
            + [
                make_block_link("unannounced", tx_index, self.seconds())
                for tx_index in range(20)
            ]
        )

    def link_log(self) -> list[dict]:
        return [
            row | {"link_id": 7 * i - 30} for i, row in enumerate(self.block_links())
        ]

    def message_repairs(self) -> list[dict]:
        message_ids = (
            self.mostly(self.mostly(2 * self.random.randrange(260), 4, chance=0.3))
            for _ in range(900)
        )
        return [
            message(message_id, self.payload()) | {"repair_id": i}
            for i, message_id in enumerate(message_ids)
        ]

    def block_records(self) -> list[dict]:
        rows = []
        for i in range(120):
            block_hash = self.block_hash()
            height = int(block_hash[6:]) if block_hash else 0
            parent = self.mostly(
                f"block-{height - self.pick(1, 1, 2, 3)}",
                None,
                block_hash,
                "block-44",
                chance=0.04,
            )
            tx_indexes = self.mostly(
                [self.index() for _ in range(self.random.randrange(12))]
            )
            rows.append(
                make_block_record(
                    i,
                    block_hash,
                    self.seconds(),
                    prev_hash=parent,
                    tx_indexes=tx_indexes,
                )
            )
        # Add two forks of equal length from the same root.
        for step in range(1, 21):
            for offset, fork in enumerate("ab"):
                parent = f"{fork}-{step - 1}" if step > 1 else "fork-root"
                rows.append(
                    make_block_record(
                        1000 + 2 * step + offset,
                        f"{fork}-{step}",
                        prev_hash=parent,
                        tx_indexes=[step],
                    )
                )
        return [*rows, make_block_record(999, "fork-root")]

    def payload(self) -> str | None:
        tx_index = self.index()
        values = [
            self.mostly(int(self.random.lognormvariate(20, 3)), "NaN", "12", 1.5, None)
            for _ in range(2)
        ]
        text = json.dumps(
            make_transaction_json(
                values,
                [self.pick(5, 5.9, "7")],
                tx_index=tx_index,
                hash=f"hash-{tx_index}",
            )
        )
        block = {
            "hash": self.block_hash(),
            "tx_indexes": self.mostly([tx_index, "8", 2.0, None, tx_index], {}),
        }
        edge_cases = [
            None,
            "",
            text[:50],
            text + "x",
            '{"op":"pong"}',
            '{"op":1,"op":1}',
            '{"a.b":[[{}]],"ü":null}',
            "[1]",
        ]
        return self.mostly(
            self.mostly(text, json.dumps({"op": "block", "x": block})),
            *edge_cases,
            chance=0.15,
        )

    def raw_messages(self) -> list[dict]:
        return [message(2 * i, self.payload(), self.seconds()) for i in range(250)]

    def wire_frames(self) -> list[dict]:
        values = [
            None,
            b"",
            b"\1" * 7,
            b"\1" * 9,
            b"\xff" * 8,
            b"\x80" + b"\0" * 7,
            b"\x7f" + b"\xff" * 7,
            b"\0" * 8,
        ]
        return [
            {
                "frame_id": i,
                "event_time": timestamp_at(i),
                "topic": topic,
                "key_bytes": b"k",
                "value_bytes": values[i % 8],
            }
            for i, topic in enumerate(["link"] * 8 + ["tx"] * 8 + ["LINK"])
        ]

    def chart_updates(self) -> list[dict]:
        names = (b"", b"s", b"S", "ü ".encode())
        starts = (-10_000, 0, 10_000)
        keys = [
            None,
            b"short",
            *(
                name + start.to_bytes(8, signed=True)
                for name in names
                for start in starts
            ),
        ]
        values = [
            None,
            "1.5",
            "-1.0E-5",
            "+3",
            ".5",
            "NaN",
            "-Infinity",
            "nan",
            " 1",
            "1\n",
            "1d",
            "0x10",
            "",
        ]
        rows = [
            {
                "update_id": update_id,
                "event_time": timestamp_at(self.seconds()),
                "chart": self.pick("ad", "rsi", "adx"),
                "window_key": self.pick(*keys),
                "value_text": self.pick(*values),
            }
            for update_id in range(150)
        ]
        return rows + rows[-10:]

    def route_rules(self) -> list[dict]:
        bounds = [
            None,
            None,
            math.nan,
            math.inf,
            -math.inf,
            -3.0,
            0.0,
            0.5,
            1.0,
            64.0,
            100.0,
            1e300,
        ]
        return [
            {
                "rule_id": rule_id,
                "rule_set": self.pick("a", "A", "b", "c", "d"),
                "priority": self.random.randrange(-2, 3),
                "lower_bound": self.pick(*bounds),
                "upper_bound": self.pick(*bounds),
                "branch_name": f"branch {rule_id % 7}",
            }
            for rule_id in range(30)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write each input table as several files, with rows shuffled so file order is unrelated to arrival order."""
    generator = _EdgeCaseGenerator(seed)
    for table, schema in TABLE_SCHEMAS.items():
        rows = getattr(generator, table)()
        generator.random.shuffle(rows)
        table_folder = Folder(output_dir / f"{table}.parquet", schema)
        for file_index in range(FILES_PER_TABLE):
            table_folder.add(rows[file_index::FILES_PER_TABLE])
    return str(output_dir)
