"""Order placement, catalog upload and sign-ups run continuously as micro-batches.

Each class is a ``foreachBatch`` function. It keeps what later batches need
(the next free id, names and emails already taken, keys already seen) as
versioned outputs, so a batch repeated after a restart rewrites only its own
version and nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import accounts as A
from bazaar.operators import catalog, intake
from bazaar.operators.ids import max_id, with_sequence
from bazaar.session import cut_lineage
from bazaar.streaming.store import VersionedStore


def _union_all(base: DataFrame, extra: DataFrame | None) -> DataFrame:
    return base if extra is None else base.unionByName(extra)


class OrderIntakeBatches:
    """Places the orders of each batch of requests; request ids seen before are skipped."""

    def __init__(self, products: DataFrame, orders: DataFrame, escrows: DataFrame, owner_wallet: str | None, root: str):
        self.products = products
        self.orders = orders
        self.escrows = escrows
        self.owner = owner_wallet
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = VersionedStore(spark, self.root)
        seen = store.all_before("seen", batch_id)
        requests = batch.dropDuplicates(["request_id"])
        if seen is not None:
            requests = requests.join(seen, "request_id", "left_anti")
        requests = cut_lineage(requests)
        placed = store.all_before("orders", batch_id)
        first_id = max(max_id(self.orders, "order_id"), max_id(self.escrows, "order_id"))
        if placed is not None:
            first_id = max(first_id, max_id(placed, "order_id"))
        result = intake.open_orders(requests, self.products, first_id + 1, self.owner)
        store.write(result["new_orders"], "orders", batch_id)
        store.write(result["new_lines"], "order_lines", batch_id)
        store.write(result["new_escrows"], "escrows", batch_id)
        store.write(result["rejects"], "rejects", batch_id)
        store.write(requests.select("request_id"), "seen", batch_id)


class CatalogUploadBatches:
    """Imports each batch of uploaded files; names imported by earlier batches count as taken."""

    def __init__(self, products: DataFrame, categories: DataFrame, product_categories: DataFrame, root: str):
        self.products = products
        self.categories = categories
        self.links = product_categories
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = VersionedStore(spark, self.root)
        done = store.all_before("files", batch_id)
        lines = batch if done is None else batch.join(done, "file", "left_anti")
        lines = cut_lineage(lines)
        products = _union_all(self.products.select("product_id", "name", "price"), store.all_before("products", batch_id))
        categories = _union_all(self.categories.select("category_id", "name"), store.all_before("categories", batch_id))
        links = _union_all(self.links.select("product_id", "category_id"), store.all_before("links", batch_id))
        result = catalog.import_catalog(lines, products, categories, links)
        new_products = result["new_products"]
        store.write(new_products.select("product_id", "name", "price"), "products", batch_id)
        store.write(result["new_categories"].select("category_id", "name"), "categories", batch_id)
        store.write(
            result["product_categories"].join(new_products.select("product_id"), "product_id", "left_semi"),
            "links",
            batch_id,
        )
        store.write(result["imported"], "imported", batch_id)
        store.write(result["rejects"], "rejects", batch_id)
        store.write(lines.select("file").distinct(), "files", batch_id)


class SignupBatches:
    """Registers each batch of sign-ups; emails accepted in earlier batches count as taken."""

    def __init__(self, accounts: DataFrame, root: str):
        self.accounts = accounts
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = VersionedStore(spark, self.root)
        seen = store.all_before("seen", batch_id)
        requests = batch.dropDuplicates(["seq"])
        if seen is not None:
            requests = requests.join(seen, "seq", "left_anti")
        earlier = store.all_before("accounts", batch_id)
        taken = A.taken_from_accounts(self.accounts)
        if earlier is not None:
            taken = taken.unionByName(earlier.select(F.lower("email").alias("_taken")))
        # The checks drop the password; nothing may be written before them.
        checked = cut_lineage(A.signup_checks(A.signups(requests), taken))
        accepted = checked.where(F.col("error").isNull()).select("seq", "email", "forename", "surname", "role")
        base = max_id(self.accounts, "user_id")
        if earlier is not None:
            base = max(base, max_id(earlier, "user_id"))
        numbered = with_sequence(accepted, [F.col("seq")], "user_id", start=base + 1)
        role_id = F.when(F.col("role") == "courier", F.lit(A.ROLE_IDS["courier"])).otherwise(
            F.lit(A.ROLE_IDS["customer"])
        )
        store.write(numbered, "accounts", batch_id)
        store.write(numbered.select("user_id", role_id.cast("bigint").alias("role_id")), "account_roles", batch_id)
        store.write(
            checked.where(F.col("error").isNotNull()).select("seq", "role", "forename", "surname", "email", "error"),
            "rejects",
            batch_id,
        )
        store.write(batch.select("seq").distinct(), "seen", batch_id)
