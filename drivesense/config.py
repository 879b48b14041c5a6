"""Thresholds and constants of the scoring rules, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringConfig:
    """Rule parameters. Every comparison that uses them is strict."""

    # Hard acceleration: avg_pitch < ha_pitch and avg_acc_y > ha_acc_y.
    ha_pitch: float = -0.14
    ha_acc_y: float = 0.38
    # Hard deceleration: avg_pitch > hd_pitch and avg_acc_y < hd_acc_y.
    hd_pitch: float = 0.25
    hd_acc_y: float = -1.0
    # Sharp turns: |avg_roll| > turn_roll and |avg_acc_x| > turn_acc_x with
    # opposite signs; lane change uses the same two limits on the ranges.
    turn_roll: float = 0.3
    turn_acc_x: float = 1.5
    # A window whose running score is below this is rash: logged and alerted.
    rash_below: float = 950.0
    # Tumbling window length in seconds.
    window_seconds: int = 5
    # Topic of map alerts.
    alert_topic: str = "map_channel"


DEFAULT_CONFIG = ScoringConfig()

# Incident labels written to the incident log, one per manoeuvre flag.
INCIDENT_LABELS = {
    "is_ha": "Hard Acceleration",
    "is_hd": "Hard Deceleration",
    "is_slt": "Sharp Left Turn",
    "is_srt": "Sharp Right Turn",
    "is_slc": "Sharp Lane Change",
}

FLAG_COLUMNS = ["is_ha", "is_hd", "is_slt", "is_srt", "is_slc"]
COUNTER_COLUMNS = ["cnt_ha", "cnt_hd", "cnt_slt", "cnt_srt", "cnt_slc"]
