"""Many-to-one joins that handle skewed join keys on the many side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.skew import HotKeys, find_hot_keys


def lookup_join(
    df: DataFrame,
    lookup: SizedDataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, broadcasting it if small and salting otherwise.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``condition`` is an additional join
    predicate. If ``df`` is expensive to compute, pass a cheaper DataFrame with a similar key
    distribution as ``skewed_like`` to use for hot key detection.
    """
    if lookup.is_small:
        return _join(df, F.broadcast(lookup.df), keys, how, condition)
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, keys)
    return salted_join(
        df, lookup.df.hint("merge"), keys, hot_keys, how, condition=condition
    )


def restrict(
    df: DataFrame, lookup_keys: SizedDataFrame, *, may_skew: bool = True
) -> DataFrame:
    """Semi-join ``df`` to ``lookup_keys`` on all columns of ``lookup_keys``.

    If the distinct keys are small enough to broadcast, ``df`` is scanned without a shuffle. Pass
    ``may_skew=False`` to skip hot key detection when ``df`` cannot have hot keys.
    """
    keys = lookup_keys.df.columns
    if not lookup_keys.is_small:
        lookup_keys = checkpoint(lookup_keys.df.distinct())
    if lookup_keys.is_small:
        return lookup_join(df, lookup_keys, keys, "left_semi")
    hot_keys = find_hot_keys(df, keys) if may_skew else HotKeys()
    return salted_join(df, lookup_keys.df.hint("merge"), keys, hot_keys, "left_semi")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key's rows across tasks and replicating its lookup rows to each.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    if not hot_keys:
        return _join(df, lookup, keys, how, condition)
    n_salts = settings.get_hot_key_split_count(df.sparkSession)
    salt = F.when(
        hot_keys.match(keys), F.pmod(F.hash(*df.columns), F.lit(n_salts))
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(hot_keys.match(keys), n_salts - 1).otherwise(0)
    )
    salted = df.withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn("_salt", F.explode(all_salts))
    return _join(salted, replicated_lookup, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra condition, without duplicating the key columns."""
    if condition is None:
        return df.join(lookup, list(keys), how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    for key, alias in key_aliases.items():
        condition &= F.col(key) == F.col(alias)
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
