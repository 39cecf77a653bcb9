"""Business constants of the productivity model, kept in one frozen object.

Every operator takes a ``rules`` argument defaulting to ``DEFAULT_RULES`` so a
site with other shift hours, another special client or other bonus tiers can
pass its own values without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # A scan is inside the shift while the hour of its wall-clock time is at
    # most this value: 00:00:00 through 18:59:59.
    last_shift_hour: int = 18
    # Location code meaning "no previous location" in WMS exports.
    no_location: str = "0"
    # Client whose outbound pallets are credited twice, and the multiplier.
    special_client: str = "EASY"
    special_multiplier: int = 2
    # Shift-log flow values (compared after upper-casing, without trimming).
    flow_out: str = "OUT"
    flow_in: str = "IN"
    # Worker status values.
    status_active: str = "activo"
    status_pending: str = "pendiente"
    status_inactive: str = "inactivo"
    # Default efficiency of a schedule row and factor of a new worker.
    default_efficiency: str = "0.85"
    default_factor: str = "1.00"
    # Origin labels reported by worker discovery, one per scan table.
    origin_box: str = "historial_cajas"
    origin_dest: str = "historial_destino"
    # Bonus periods run from this day of a month to the day before it in the
    # next month (16th to 15th).
    period_start_day: int = 16
    # A period's bonuses are fixed when this day of the month in which it ends begins.
    period_close_day: int = 21
    # Bonus-pool tiers: (upper bound of billed pallets, rate per pallet); the
    # last rate applies above every bound. The whole amount takes one rate.
    pool_tiers: tuple = ((15000, 75), (25000, 85), (30000, 115))
    pool_top_rate: int = 125
    # Row-count bound under which a lookup side is broadcast; above it the
    # join falls back to a shuffle join.
    broadcast_max_rows: int = 2_000_000
    # Accepted roles for role suggestions, and logins shared by many people
    # that must not be used as examples.
    scanning_roles: tuple = ("RECEPCIONISTA", "GRUERO", "OPERARIO")
    shared_logins: tuple = ("GRUA01", "RECEP01")
    # Every valid worker status (the audit flags any other value).
    statuses: tuple = ("activo", "pendiente", "inactivo")


DEFAULT_RULES = Rules()
