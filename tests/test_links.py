"""Groups of linked ids."""

import random

import pytest

from tests.compare import assert_same_rows, duck
from tidemark.operators.links import linked_groups
from tidemark.plans import sessions


def plain_groups(pairs):
    group = {m: m for m, v in pairs if None not in (m, v)}
    changed = True
    while changed:
        changed = False
        least = {}
        for m, v in pairs:
            if None not in (m, v):
                least[v] = min(least.get(v, m), group[m])
        for m, v in pairs:
            if None not in (m, v) and least[v] < group[m]:
                group[m], changed = least[v], True
    sizes = {}
    for g in group.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {(m, g) for m, g in group.items() if sizes[g] > 1}


def test_groups_equal_plain_search(spark):
    draw = random.Random(3)
    chain = list(range(1000, 1060))
    draw.shuffle(chain)  # a long chain whose ids go up and down
    pairs = [(m, f"c{i + j}") for i, m in enumerate(chain) for j in (0, 1)]
    pairs += [(m, "hot") for m in range(2000, 2300)] * 2 + [(2100, "x"), (5, "x")]
    pairs += [(draw.randrange(3000, 3200), f"r{draw.randrange(150)}") for _ in range(230)]
    pairs += [(7, "alone"), (7, "alone"), (8, None), (9, None), (None, "x"), (None, "alone")]
    found = linked_groups(spark.createDataFrame(pairs, "m long, v string"), "m", "v").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_groups(pairs)


def test_nothing_linked_gives_no_groups(spark):
    assert linked_groups(spark.createDataFrame([(1, "a"), (2, "b")], "m long, v string"), "m", "v").count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_linked_users_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(sessions.linked_user_groups(spark, folder), duck(folder), sessions.LINKED_USER_GROUPS_SQL)
