"""How filters on a corpus overlap: what each removes, at any place in any order of them.

Each filter has a table of the rows that fail it, and each label one of the rows that have it. Semi
and anti joins part the corpus by these tables, one after another, so every row ends in a cell: the
set of tables that hold it. The survivors of a run of filters are the rows in cells that share no
filter with it, whatever the order. So the joins grow with the number of filters, not of their orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import Staging
from landfall.llm.texts import map_texts

#: More filters have too many orders to list: 7 have 5,040.
MOST_FILTERS = 7
CAPITALS, SIGNS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"


def failed_rules(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, has many capitals, or holds signs of markup."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    signs = len(raw) != len(raw.translate(None, SIGNS))
    return len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), signs


def text_filters(
    docs: DataFrame, staging: Staging, id: str = "doc_id", text: str = "text", part: str = "source"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows of `docs` as (row, doc_id, part), and for each filter the table of rows that fail it.

    Filters: A to D are those of `failed_rules`; E finds a text that a smaller id has too, by its
    SHA-256. NULL counts as the empty text. A row with a NULL id never fails E, nor makes others fail.
    """

    def make() -> object:
        from hashlib import sha256

        def run(texts: list) -> list:
            texts = [x or "" for x in texts]
            return [*zip(*map(failed_rules, texts)), [sha256(x.encode()).digest() for x in texts]] if texts else [[]] * 5

        return run

    rows = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    found = map_texts(rows, ["doc_id", "part"], "text", "A boolean, B boolean, C boolean, D boolean, digest binary", make)
    found = staging.write(found.withColumn("row", F.monotonically_increasing_id()), "found")
    failing = {name: found.where(name).select("row") for name in "ABCD"}
    with_id = found.where("doc_id is not null")
    first = with_id.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing["E"] = with_id.join(first, ["digest", "doc_id"], "left_anti").select("row")
    return found.select("row", "doc_id", "part"), failing


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], labels: dict[str, DataFrame], staging: Staging) -> DataFrame:
    """What each filter does at each step of each order: one row per part, order and step.

    `rows` has a column `part` and the key columns of the other tables; `failing` and `labels` give
    per name the keys of the rows that fail a filter or have a label. A key may repeat there and may
    be missing in `rows`. A NULL key is in no table.

    Columns: `part`, `filter_order` (the names in order, joined), `step` from 1, and numbers of rows
    of that part: `kept` after the step, `removed` by it, `redundant` (fail its filter but were
    removed before), `unique_fails` (fail its filter alone), `<label>_lost` for each label (removed
    here), and `shapley`: removed by its filter, summed over all orders. A part without failing rows
    has zeros; an empty table gives an empty one.
    """
    count = len(failing)
    if not 0 < count <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be audited, not {count}")
    cells = rows.withColumn("cell", F.lit(0))
    for i, keys in enumerate([*failing.values(), *labels.values()]):
        keys = staging.write(keys, f"keys-{i}")
        inside, outside = (cells.join(keys, keys.columns, how) for how in ("left_semi", "left_anti"))
        inside = inside.withColumn("cell", F.col("cell").bitwiseOR(F.lit(1 << i)))
        cells = staging.write(inside.unionByName(outside), f"cells-{i}")
        if i:
            staging.drop(f"cells-{i - 1}")

    filters, n = F.expr(f"cell & {(1 << count) - 1}"), F.col("n")
    small = cells.groupBy("part", "cell").agg(F.count("*").alias("n")).withColumn("failed", filters)
    # Each filter after each set of others: at most 448 rows per cell.
    steps = small.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    steps = steps.withColumn("earlier", F.explode(F.sequence(F.lit(0), F.lit((1 << count) - 1))))
    steps = steps.withColumn("own", F.expr("shiftleft(1, filter)")).where("earlier & own = 0")
    fails, before = F.expr("failed & own != 0"), F.expr("failed & earlier != 0")
    total = lambda condition, value=n: F.sum(F.when(condition, value).otherwise(0))
    # A row counts in the orders that have this filter before all others that it fails.
    orders = F.expr(f"n * {factorial(count)} div bit_count(failed)")
    results = steps.groupBy("part", "filter", "earlier").agg(
        total(~fails & ~before).alias("kept"),
        total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"),
        total(F.expr("failed = own")).alias("unique_fails"),
        *[total(fails & ~before & F.expr(f"cell & {1 << count + i} != 0")).alias(f"{name}_lost") for i, name in enumerate(labels)],
        total(fails, orders).alias("shapley"),
    )
    names, listed = list(failing), []
    for order in permutations(range(count)):
        for step, at in enumerate(order):
            listed.append(("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), at))
    orders = rows.sparkSession.createDataFrame(listed, "filter_order string, step int, earlier int, filter int")
    figures = [c for c in results.columns if c not in ("part", "filter", "earlier")]
    return results.join(F.broadcast(orders), ["earlier", "filter"]).select("part", "filter_order", "step", *figures)
