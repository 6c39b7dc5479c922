"""Fund register: from the lines of a register snapshot to the table of active funds.

A register line becomes a fund when its situation is exactly ``EM FUNCIONAMENTO
NORMAL``, its condominium is exactly ``Aberto`` (open-ended) and its net
assets are not 0 (missing and negative values pass). The filter runs first and
the de-duplication second, so per fund the surviving line with the highest
line number wins and a later cancelled line never hides an earlier active one.
Missing fees default to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Situation of a fund in normal operation.
ACTIVE_SITUATION = "EM FUNCIONAMENTO NORMAL"
#: Condominium type of an open-ended fund.
OPEN_CONDOMINIUM = "Aberto"

FUND_COLUMNS = ("fund_id", "name", "fund_class", "target_index", "performance_fee", "admin_fee")


def _fee(c: str):
    v = F.col(c)
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v).cast("double")


def rejection_reason():
    """The first failed filter of a register line, NULL when it passes them all."""
    return (
        F.when(~F.col("sit").eqNullSafe(ACTIVE_SITUATION), F.lit("not_normal"))
        .when(~F.col("condom").eqNullSafe(OPEN_CONDOMINIUM), F.lit("not_open"))
        .when(F.col("vl_patrim_liq").eqNullSafe(0), F.lit("no_equity"))
    )


def keep_active(lines: DataFrame) -> DataFrame:
    """Lines that pass the three filters."""
    return lines.where(rejection_reason().isNull())


def funds_from_lines(lines: DataFrame, snapshot_keys: tuple[str, ...] = ()) -> DataFrame:
    """The funds table of register lines: one row per snapshot key and fund.

    ``snapshot_keys`` names columns that tell snapshots apart (for example the
    register file name) so several snapshots are cleaned in one job. The
    de-duplication is a grouped ``max_by`` on line number, which combines
    partially before the shuffle, so one fund with many lines does not load one
    task with all of them.
    """
    keys = list(snapshot_keys)
    best = (
        keep_active(lines)
        .groupBy(*keys, "cnpj_fundo")
        .agg(F.max_by(F.struct("denom_social", "classe", "rentab_fundo", "taxa_perfm", "taxa_adm"),
                      F.col("line_no")).alias("_l"))
    )
    return best.select(
        *keys,
        F.col("cnpj_fundo").alias("fund_id"),
        F.col("_l.denom_social").alias("name"),
        F.col("_l.classe").alias("fund_class"),
        F.col("_l.rentab_fundo").alias("target_index"),
        _fee("_l.taxa_perfm").alias("performance_fee"),
        _fee("_l.taxa_adm").alias("admin_fee"),
    )


def register_rejects(lines: DataFrame, snapshot_keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Lines that do not become funds, with the first reason that applies.

    ``not_normal``, ``not_open`` and ``no_equity`` come from the filters;
    ``superseded`` marks a surviving line when the same fund has a surviving
    line with a higher line number. Returns ``file_name, line_no, cnpj_fundo, reason``.
    """
    keys = list(snapshot_keys)
    tagged = lines.select(*keys, *[c for c in ("file_name",) if c not in keys],
                          "line_no", "cnpj_fundo", rejection_reason().alias("reason"))
    last_line = (
        tagged.where(F.col("reason").isNull())
        .groupBy(*keys, "cnpj_fundo").agg(F.max("line_no").alias("_max_line"))
    )
    joined = tagged.join(last_line, [*keys, "cnpj_fundo"], "left")
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("line_no") < F.col("_max_line"), F.lit("superseded")),
    )
    return (
        joined.select(*keys, *[c for c in ("file_name",) if c not in keys],
                      "line_no", "cnpj_fundo", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
