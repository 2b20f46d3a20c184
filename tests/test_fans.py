"""Common fans against plain counting, with an author whose games fill many parts."""

import random
from itertools import combinations

from reviewlake.operators import fans


def test_active_authors_are_split_and_count_fully(spark):
    pick = random.Random(4)
    liked = {f"a{i}": set(pick.sample(range(60), pick.randrange(8))) for i in range(80)} | {"busy": set(range(60)), "once": {7}}
    likes = spark.createDataFrame([(a, g) for a, games in liked.items() for g in games], "author string, game long")
    expected = {}
    for games in liked.values():
        for pair in combinations(sorted(games), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for part in (4, 1000):
        assert {(r.a, r.b): r.n_common for r in fans.common_fans(likes, part).collect()} == expected
