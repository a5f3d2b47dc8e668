"""The marine fleet preset: feed schemas, channel groups and the analysis period.

Everything here describes the two raw feeds a container ship sends ashore: the
main-engine feed (one reading time, 100 sensor channels) and the voyage feed
(navigation, cargo and weather, 38 channels).  Operators elsewhere take column
names as arguments; this module only supplies the defaults for this fleet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

ENTITY = "vessel_code"
TIME = "datetime"
KEY = (ENTITY, TIME)
LABEL = "speed_overground"


def _expand(layout):
    """Turn (name, n) entries into column names; n=None is a single column, else name1..nameN."""
    names = []
    for name, n in layout:
        if n is None:
            names.append(name)
        else:
            names.extend(f"{name}{i}" for i in range(1, n + 1))
    return names


# Engine feed channels in table order; numbered entries are sensor banks
# (12 cylinders or 4 turbochargers / coolers per ship).
ENGINE_CHANNELS = _expand([
    ("airCoolerCWInLETPress", None),
    ("scavAirFireDetTempNo", 12),
    ("coolerCWinTemp", None),
    ("cfWInPress", None),
    ("controlAirPress", None),
    ("cylLoTemp", None),
    ("exhVVSpringAirInPress", None),
    ("foFlow", None),
    ("foInPress", None),
    ("foInTemp", None),
    ("hfoViscocityHighLow", None),
    ("hpsBearingTemp", None),
    ("jcfWInTempLow", None),
    ("cylExhGasOutTempNo", 12),
    ("cylJCFWOutTempNo", 12),
    ("cylPistonCOOutTempNo", 12),
    ("tcExhGasInTempNo", 4),
    ("tcExhGasOutTempNo", 4),
    ("tcLOInLETPressNo", 4),
    ("tcLOOutLETTempNo", 4),
    ("tcRPMNo", 4),
    ("orderRPMBridgeLeverer", None),
    ("rpm", None),
    ("scavAirInLetPress", None),
    ("scavAirReceiverTemp", None),
    ("startAirPress", None),
    ("thrustPadTemp", None),
    ("mainLOInLetPress", None),
    ("mainLOInTemp", None),
    ("foTemperature", None),
    ("foTotVolume", None),
    ("power", None),
    ("scavengeAirPressure", None),
    ("torque", None),
    ("coolingWOutLETTempNo", 4),
    ("foVolConsumption", None),
    ("foConsumption", None),
    ("foID", None),
])

# Voyage feed channels in table order.
VOYAGE_CHANNELS = [
    "power", "apparent_wind_speed", "speed_overground", "stw_long", "stw_trans", "rpm",
    "apparent_wind_angle", "total_teus", "total_feus", "cons_ifo_static_counter",
    "port_mid_draft", "stbd_mid_draft", "draft_aft", "draft_fore", "stw", "equivalent_teus",
    "mid_draft", "latitude", "longitude", "cons_ifo_static1_counter", "wind_speed",
    "wind_ucomp", "wind_vcomp", "wind_wave_dir", "wind_wave_height", "wind_wave_mean_period",
    "current_ucomp", "current_vcomp", "relative_humidity", "primary_wave_dir",
    "primary_wave_length", "primary_wave_mean_period", "swell_wave_dir", "swell_wave_height",
    "swell_wave_mean_period", "air_temperature", "comb_wind_swell_wave_height", "direction",
]


def _schema(entity_type, channels):
    return T.StructType(
        [T.StructField(ENTITY, entity_type, True), T.StructField(TIME, T.TimestampType(), True)]
        + [T.StructField(c, T.DoubleType(), True) for c in channels]
    )


# Declared on read, never inferred.  The voyage system stores the vessel code as int.
ENGINE_SCHEMA = _schema(T.LongType(), ENGINE_CHANNELS)
VOYAGE_SCHEMA = _schema(T.IntegerType(), VOYAGE_CHANNELS)

# Voyage channels that duplicate engine channels; the engine's copy is authoritative.
SHARED_CHANNELS = ["rpm", "power"]

# Channels the speed model never uses: spare bank members (No11, No12, No4), counters,
# codes and the speed-through-water readings, in the order they are listed for pruning.
UNUSED_CHANNELS = [
    "foTotVolume", "scavAirInLetPress", "scavengeAirPressure", "scavAirFireDetTempNo11",
    "scavAirFireDetTempNo12", "coolerCWinTemp", "cylLoTemp", "hfoViscocityHighLow",
    "hpsBearingTemp", "cylExhGasOutTempNo11", "cylExhGasOutTempNo12", "cylJCFWOutTempNo11",
    "cylJCFWOutTempNo12", "cylPistonCOOutTempNo11", "cylPistonCOOutTempNo12", "stw",
    "stw_long", "stw_trans", "tcExhGasInTempNo4", "tcExhGasOutTempNo4", "tcLOInLETPressNo4",
    "tcLOOutLETTempNo4", "tcRPMNo4", "orderRPMBridgeLeverer", "coolingWOutLETTempNo4",
    "foConsumption", "foID",
]

# Sensor-bank prefixes, matched case-sensitively; each prefix also names the bank's summary column.
BANK_PREFIXES = [
    "scavAirFireDetTempN", "cylExhGasOutTempN", "cylJCFWOutTempNo", "cylPistonCOOutTempNo",
    "tcExhGasInTempN", "tcExhGasOutTempN", "tcLOInLETPressNo", "tcLOOutLETTempNo",
    "coolingWOutLETTemp", "tcRPM",
]

# The bank summarised by its hottest member rather than its mean when missing members are skipped.
MAX_BANKS = ["coolingWOutLETTemp"]

# Analysis period: readings strictly after START and strictly before END.
PERIOD_START = _dt.datetime(2016, 1, 31, 23, 0, 0, tzinfo=_dt.timezone.utc)
PERIOD_END = _dt.datetime(2018, 3, 31, 23, 0, 0, tzinfo=_dt.timezone.utc)

# Vessels the speed model is trained on, and the vessel it is scored on.
TRAINING_VESSELS = [6, 7, 8]
SCORED_VESSELS = [5]

# Length of one sequence sample (inputs plus the target) for sequence models.
SEQUENCE_LENGTH = 100

# Tables in a data folder.
ENGINE_TABLE = "engine_readings"
VOYAGE_TABLE = "voyage_readings"
RANGES_TABLE = "channel_ranges"


def pruned(columns):
    """Columns left after dropping the unused channels (the key is always kept)."""
    unused = set(UNUSED_CHANNELS)
    return [c for c in columns if c not in unused]


def aligned_channels():
    """Channel order of the aligned, pruned table: engine channels, then voyage channels."""
    voyage = [c for c in VOYAGE_CHANNELS if c not in SHARED_CHANNELS]
    return pruned(ENGINE_CHANNELS) + pruned(voyage)


def model_features():
    """The speed model's features, in table order: every aligned channel but the label."""
    return [c for c in aligned_channels() if c != LABEL]
