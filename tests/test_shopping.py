import random
from collections import Counter
from itertools import permutations

from tillroll.operators import shopping
from tillroll.schemas import RETAIL_CSV_SCHEMA


def line(invoice, product, customer):
    return (invoice, product, None, 1, "1/5/2024 10:00", 1.0, customer, "United Kingdom")


def test_recommendations_gather_each_customers_products_once(spark):
    lines = [line("i1", "a", 1), line("i1", "b", 1), line("i2", "a", 2), line("i2", "a", 2), line("i3", "c", 3), line("i4", "b", 4), line("i4", "c", 4)]
    out = shopping.customer_recommendations(spark.createDataFrame(lines, RETAIL_CSV_SCHEMA), min_support=0.2)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert sorted(map(tuple, out.collect())) == [(1, 1, "c", 0.5), (2, 1, "b", 0.5), (3, 1, "b", 0.5), (4, 1, "a", 0.5)]


def test_recommendations_follow_a_product_only_as_far_as_the_best_can_stand(spark):
    pairs = spark.createDataFrame([("hub", f"p{i:02}", 1 - i / 100) for i in range(50)], "product string, also_bought string, confidence double")
    bought = spark.createDataFrame([(1, ["hub"]), (2, ["hub", "p00"])], "CustomerID long, products array<string>")
    found = shopping.candidates(bought, shopping.ranked_leads(pairs), k=3).filter("owned = 'hub'").collect()
    assert sorted((r.CustomerID, r.also_bought) for r in found) == sorted(
        [(1, "hub"), *((1, f"p{i:02}") for i in range(4)), (2, "hub"), *((2, f"p{i:02}") for i in range(5))]
    )


def test_recommendations_equal_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    lines = [line(f"i{rng.randrange(60)}", rng.choice("aaabbcdefghij"), rng.randrange(8)) for _ in range(400)]
    lines += lines[:20] + [line(None, "a", 1), line("i1", None, 1), line("i1", "a", None)]
    baskets, owned = {}, {}
    for invoice, product, _, _, _, _, customer, _ in lines:
        if None not in (invoice, product, customer):
            baskets.setdefault((invoice, customer), set()).add(product)
            owned.setdefault(customer, set()).add(product)
    # A customer who has bought everything gets nothing, so each gives up some products.
    gone = {(c, p) for c in owned for p in rng.sample("abcdefghij", 5)}
    lines = [x for x in lines if (x[6], x[1]) not in gone]
    baskets = {k: left for k, v in baskets.items() if (left := {p for p in v if (k[1], p) not in gone})}
    holders, together = Counter(p for v in baskets.values() for p in v), Counter(x for v in baskets.values() for x in permutations(v, 2))
    want = []
    for customer in owned:
        has = {p for k, v in baskets.items() if k[1] == customer for p in v}
        score = {}
        for (a, b), n in together.items():
            if a in has and b not in has and n >= 0.01 * len(baskets):
                score[b] = max(score.get(b, 0), n / holders[a])
        best = sorted(score, key=lambda p: (-score[p], p))[:2]
        want += [(customer, i, p, score[p]) for i, p in enumerate(best, 1)]
    got = shopping.customer_recommendations(spark.createDataFrame(lines, RETAIL_CSV_SCHEMA), k=2)
    assert len(want) > 8 and sorted(map(tuple, got.collect())) == sorted(want)
