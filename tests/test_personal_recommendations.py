"""The laws of the named recommendations: few rows and distinct ranks per user."""

from collections import defaultdict

from playrec.plans.recommend import personal_recommendations
from tests.compare import data_dir


def test_each_user_has_each_rank_once(spark):
    ranks = defaultdict(list)
    for row in personal_recommendations(spark, data_dir("sf0.01")).collect():
        ranks[row.user_id].append(row.ranks)
    assert ranks and all(len(own) == len(set(own)) <= 10 and set(own) <= set(range(1, 11)) for own in ranks.values())
