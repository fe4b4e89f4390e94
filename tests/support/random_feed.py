"""Synthetic change feed that covers every sequence of four operations on a product."""

import itertools
import random

from tests.support.awkward_rows import make_change, make_product

_OPS = ("insert", "replace", "update", "delete")


def generate_change_feed(seed: int) -> tuple[list[dict], list[dict]]:
    """Return initial products and shuffled changes with duplicate deliveries. Half of the changed products exist initially."""
    rng = random.Random(seed)
    op_sequences = [*itertools.product(_OPS, repeat=4), rng.choices(_OPS, k=300)]
    products, changes = [], []
    for product_id, (exists, op_sequence) in enumerate(
        itertools.product((True, False), op_sequences), 1_000_000
    ):
        if exists:
            products.append(
                make_product(product_id, f"original item{product_id}", "shared words")
            )
        for op in op_sequence:
            change_id = 1000 + len(changes)
            values = {
                "price": change_id,
                "rating": change_id % 10,
                "reviews_count": change_id,
                "in_stock": change_id % 2,
            }
            doc = {
                "title": f"version{change_id} shared",
                **dict(rng.sample(sorted(values.items()), 2)),
            }
            changes.append(make_change(change_id, op, product_id, doc))
    changes += rng.sample(changes, 200)
    rng.shuffle(changes)
    return products, changes
