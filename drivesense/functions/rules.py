"""The five manoeuvre rules as Column expressions and as SQL functions.

Each rule reads window means (or ranges) and compares them strictly with the
thresholds of :class:`drivesense.config.ScoringConfig`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

from drivesense.config import DEFAULT_CONFIG, ScoringConfig


def _lit(v: float) -> Column:
    return F.lit(float(v))


def hard_acceleration(avg_pitch: Column, avg_acc_y: Column,
                      cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Hard acceleration: pitch below ha_pitch and forward acceleration above ha_acc_y."""
    return (avg_pitch < _lit(cfg.ha_pitch)) & (avg_acc_y > _lit(cfg.ha_acc_y))


def hard_deceleration(avg_pitch: Column, avg_acc_y: Column,
                      cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Hard braking: pitch above hd_pitch and forward acceleration below hd_acc_y."""
    return (avg_pitch > _lit(cfg.hd_pitch)) & (avg_acc_y < _lit(cfg.hd_acc_y))


def sharp_left_turn(avg_roll: Column, avg_acc_x: Column,
                    cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Sharp left turn: roll above turn_roll and lateral acceleration below -turn_acc_x."""
    return (avg_roll > _lit(cfg.turn_roll)) & (avg_acc_x < _lit(-cfg.turn_acc_x))


def sharp_right_turn(avg_roll: Column, avg_acc_x: Column,
                     cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Sharp right turn: roll below -turn_roll and lateral acceleration above turn_acc_x."""
    return (avg_roll < _lit(-cfg.turn_roll)) & (avg_acc_x > _lit(cfg.turn_acc_x))


def roll_range(max_roll: Column, min_roll: Column) -> Column:
    """Spread of roll within a window."""
    return F.abs(max_roll - min_roll)


def acc_x_range(max_acc_x: Column, min_acc_x: Column) -> Column:
    """Spread of lateral acceleration within a window."""
    return F.abs(max_acc_x - min_acc_x)


def sharp_lane_change(max_roll: Column, min_roll: Column, max_acc_x: Column,
                      min_acc_x: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Sharp lane change: roll and lateral-acceleration ranges both above the turn limits."""
    return ((roll_range(max_roll, min_roll) > _lit(cfg.turn_roll))
            & (acc_x_range(max_acc_x, min_acc_x) > _lit(cfg.turn_acc_x)))


def _d(v: float) -> str:
    """A Spark SQL double literal (plain decimals would be DECIMAL)."""
    return f"CAST({float(v)!r} AS DOUBLE)"


def sql_function_ddl(cfg: ScoringConfig = DEFAULT_CONFIG) -> list[str]:
    """CREATE statements of the three rule functions for Spark SQL."""
    return [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION is_hard_acceleration(
              avg_pitch DOUBLE, avg_acc_y DOUBLE, deceleration BOOLEAN)
            RETURNS BOOLEAN
            RETURN CASE
              WHEN avg_pitch IS NULL OR avg_acc_y IS NULL OR deceleration IS NULL THEN NULL
              WHEN deceleration THEN avg_pitch > {_d(cfg.hd_pitch)} AND avg_acc_y < {_d(cfg.hd_acc_y)}
              ELSE avg_pitch < {_d(cfg.ha_pitch)} AND avg_acc_y > {_d(cfg.ha_acc_y)}
            END""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION is_sharp_turn(
              avg_roll DOUBLE, avg_acc_x DOUBLE, direction STRING)
            RETURNS BOOLEAN
            RETURN CASE
              WHEN avg_roll IS NULL OR avg_acc_x IS NULL OR direction IS NULL THEN NULL
              WHEN direction = 'left' THEN avg_roll > {_d(cfg.turn_roll)} AND avg_acc_x < {_d(-cfg.turn_acc_x)}
              WHEN direction = 'right' THEN avg_roll < {_d(-cfg.turn_roll)} AND avg_acc_x > {_d(cfg.turn_acc_x)}
              ELSE raise_error(concat('unknown turn direction: ', direction))
            END""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION is_sharp_lane_change(
              max_roll DOUBLE, min_roll DOUBLE, max_acc_x DOUBLE, min_acc_x DOUBLE)
            RETURNS BOOLEAN
            RETURN CASE
              WHEN max_roll IS NULL OR min_roll IS NULL OR max_acc_x IS NULL OR min_acc_x IS NULL THEN NULL
              ELSE abs(max_roll - min_roll) > {_d(cfg.turn_roll)}
                   AND abs(max_acc_x - min_acc_x) > {_d(cfg.turn_acc_x)}
            END""",
    ]


def register_sql_functions(spark: SparkSession, cfg: ScoringConfig = DEFAULT_CONFIG) -> None:
    """Register is_hard_acceleration, is_sharp_turn and is_sharp_lane_change."""
    for ddl in sql_function_ddl(cfg):
        spark.sql(ddl)
