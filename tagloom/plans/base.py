"""Base tables of one input folder, built once per session and kept as written tables.

Several reports read the same action fact or catalogue. A ``Workspace`` builds
each base table on first use and writes it as parquet under the session's
checkpoint folder, so later readers start from the written table (with column
pruning and predicate pushdown) instead of recomputing the lineage, and a lost
executor never forces a rebuild from the raw inputs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules as R
from ..session import ensure_checkpoint_dir, output_root, splits_skewed_joins
from ..sources.tables import RawTables
from . import actions, catalog, tags, users, words


class Workspace:
    """``instead`` replaces raw tables by others, by name."""

    def __init__(self, spark: SparkSession, source_dir: str, rules: R.ProfileRules = R.DEFAULT_RULES,
                 stage: bool = True, instead: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.rules = rules
        self.raw = RawTables(spark, source_dir, instead or {})
        self.stage = stage
        self._memo: dict[str, DataFrame] = {}
        self._stage_root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tagloom-{uuid.uuid4().hex}"

    def _staged(self, name: str, build: Callable[[], DataFrame], stage: bool = True) -> DataFrame:
        if name not in self._memo and not stage:
            return build()
        if name not in self._memo:
            df = build()
            if self.stage:
                path = f"{self._stage_root}/{name}"
                df.write.mode("overwrite").parquet(path)
                df = self.spark.read.parquet(path)
            self._memo[name] = df
        return self._memo[name]

    def _lazy(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # users
    def users(self) -> DataFrame:
        return self._lazy("user_info", lambda: users.user_info(self.raw.shop_users, self.rules))

    def canonical_users(self) -> DataFrame:
        return self._lazy("canonical_users", lambda: users.canonical_users(self.users()))

    # catalogue
    def judged_cards(self, stage: bool = True) -> DataFrame:
        """Every extracted card with the reason to drop it (the one Python step, so worth staging
        when several jobs read it; ``stage=False`` for a single reader)."""
        return self._staged("judged_cards", lambda: catalog.extract_judged_cards(
            self.raw.listing_pages, self.raw.category_personas, self.rules), stage)

    def catalog(self, stage: bool = True) -> DataFrame:
        if not stage and "judged_cards" not in self._memo:
            return catalog.catalog_from_judged(self.judged_cards(stage=False))
        return self._lazy("product_info", lambda: catalog.catalog_from_judged(self.judged_cards()))

    def product_lookup(self, stage: bool = True) -> DataFrame:
        if not stage and "judged_cards" not in self._memo:
            return catalog.product_lookup(self.catalog(stage=False))
        return self._lazy("product_lookup", lambda: catalog.product_lookup(self.catalog()))

    def product_words(self, stage: bool = True) -> DataFrame:
        """The product-word table; ``stage=False`` for a single reader skips writing it."""
        return self._staged("product_word_info", lambda: words.product_words(
            self.catalog(stage), self.raw.seg_dict, self.raw.stop_words), stage)

    # actions
    def log_dedup(self) -> DataFrame:
        return self._lazy("action_log_dedup", lambda: actions.action_log_dedup(self.raw.action_log))

    def _hot_source(self, log: DataFrame) -> DataFrame | None:
        """Where to count hot join keys, or None when adaptive execution splits skewed joins.

        A dimension small enough to broadcast never concentrates a key in one
        task; a sort-merge join does, and adaptive execution splits such
        partitions itself. Only without it are hot keys salted explicitly.
        """
        return None if splits_skewed_joins(self.spark) else log

    def action_fact(self, stage: bool = True) -> DataFrame:
        """The action fact; ``stage=False`` for a single reader skips writing it."""
        return self._staged("action_info", lambda: actions.enrich(
            self.log_dedup(), *self.dimensions(), self.rules,
            hot_source=self._hot_source(self.raw.action_log)), stage)

    def timed_fact(self) -> DataFrame:
        """The action fact with log_id and the exact times of event and arrival (``ts``, ``recv_ts``)."""
        return actions.enrich(self.log_dedup(), *self.dimensions(), self.rules, keep=("log_id", "ts", "recv_ts"),
                              hot_source=self._hot_source(self.raw.action_log))

    def activity(self) -> DataFrame:
        """Score, actions and purchases per user, persona and hour bucket, for jobs that need several tags."""
        return self._staged("activity", lambda: tags.activity(self.action_fact(stage=False)))

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Users and products by key, as written tables.

        Adaptive execution splits a hot key only when both sides of a join come straight from a shuffle,
        which an aggregate on the join key doesn't.
        """
        return (self._staged("user_dimension", lambda: actions.users_dimension(self.users())),
                self._staged("product_dimension", lambda: self.product_lookup(stage=False)))

    def product_prices(self) -> DataFrame:
        """Each product's least catalogue price, as a written table."""
        return self._staged("product_prices", lambda: self.catalog().groupBy("product_id").agg(
            F.min("product_price").alias("price")))

    def action_fact_of(self, log: DataFrame) -> DataFrame:
        """The action fact of another log with this workspace's users and products."""
        return actions.enrich(actions.action_log_dedup(log), *self.dimensions(), self.rules,
                              hot_source=self._hot_source(log))


_WORKSPACES: dict[tuple, tuple[object, Workspace]] = {}
_RULES: ContextVar[R.ProfileRules] = ContextVar("profile_rules", default=R.DEFAULT_RULES)


@contextmanager
def profile_rules(rules: R.ProfileRules) -> Iterator[None]:
    """Jobs called inside this context build users, actions and tags by ``rules`` instead of the default ones."""
    token = _RULES.set(rules)
    try:
        yield
    finally:
        _RULES.reset(token)


def _input_state(spark: SparkSession, source_dir: str) -> object:
    """A value that changes when input files are added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return tuple(files.agg(F.count("*"), F.bit_xor("file")).first())


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    """The session's shared workspace for an input folder; changed input files or rules start a new one."""
    key = (id(spark), source_dir, _RULES.get())
    state = _input_state(spark, source_dir)
    if key not in _WORKSPACES or _WORKSPACES[key][0] != state:
        _WORKSPACES[key] = (state, Workspace(spark, source_dir, _RULES.get()))
    return _WORKSPACES[key][1]


def clear_workspaces() -> None:
    """Forget shared workspaces so the next job builds its base tables afresh."""
    _WORKSPACES.clear()


def output_folder(spark: SparkSession, source_dir: str) -> str:
    """Where the tables built from one input folder are published.

    Every input folder and rule set has its own, so the results of several can be read side by side.
    """
    source = source_dir.rstrip("/")
    made_from = source if _RULES.get() == R.DEFAULT_RULES else f"{source} {_RULES.get()}"
    return f"{output_root(spark)}/{source.rsplit('/', 1)[-1]}-{hashlib.sha256(made_from.encode()).hexdigest()[:8]}"


def write_table(df: DataFrame, name: str, source_dir: str) -> DataFrame:
    """Publish ``df`` as the parquet table ``name``, replacing the one of an earlier run, and read it back."""
    spark = df.sparkSession
    path = f"{output_folder(spark, source_dir)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
