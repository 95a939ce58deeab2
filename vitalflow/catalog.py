"""Fixed vocabularies of the health data model.

These values must match what health exports and the webhook exporter actually write, so
they are listed verbatim.
"""

from __future__ import annotations

# Metric key -> health-export type identifier, in catalogue order. Quantity types carry the
# prefix HKQuantityTypeIdentifier; sleep is the single category type.
EXPORT_TYPES: dict[str, str] = {
    "steps": "HKQuantityTypeIdentifierStepCount",
    "heart_rate": "HKQuantityTypeIdentifierHeartRate",
    "resting_hr": "HKQuantityTypeIdentifierRestingHeartRate",
    "active_energy": "HKQuantityTypeIdentifierActiveEnergyBurned",
    "basal_energy": "HKQuantityTypeIdentifierBasalEnergyBurned",
    "distance_walk": "HKQuantityTypeIdentifierDistanceWalkingRunning",
    "distance_cycling": "HKQuantityTypeIdentifierDistanceCycling",
    "flights_climbed": "HKQuantityTypeIdentifierFlightsClimbed",
    "sleep": "HKCategoryTypeIdentifierSleepAnalysis",
    "body_mass": "HKQuantityTypeIdentifierBodyMass",
    "bmi": "HKQuantityTypeIdentifierBodyMassIndex",
    "body_fat": "HKQuantityTypeIdentifierBodyFatPercentage",
    "lean_body_mass": "HKQuantityTypeIdentifierLeanBodyMass",
    "walking_speed": "HKQuantityTypeIdentifierWalkingSpeed",
    "walking_steadiness": "HKQuantityTypeIdentifierAppleWalkingSteadiness",
    "dietary_energy": "HKQuantityTypeIdentifierDietaryEnergyConsumed",
    "dietary_protein": "HKQuantityTypeIdentifierDietaryProtein",
    "dietary_carbs": "HKQuantityTypeIdentifierDietaryCarbohydrates",
    "dietary_fat": "HKQuantityTypeIdentifierDietaryFatTotal",
    "headphone_audio": "HKQuantityTypeIdentifierHeadphoneAudioExposure",
    "walking_step_length": "HKQuantityTypeIdentifierWalkingStepLength",
    "walking_double_support": "HKQuantityTypeIdentifierWalkingDoubleSupportPercentage",
    "walking_asymmetry": "HKQuantityTypeIdentifierWalkingAsymmetryPercentage",
}

SLEEP = "sleep"
METRICS: tuple[str, ...] = tuple(EXPORT_TYPES)
QUANTITY_METRICS: tuple[str, ...] = tuple(m for m in METRICS if m != SLEEP)

# Webhook (health auto-export) metric name -> metric key. Sleep arrives as
# "sleep_analysis" with nightly stage hours and is handled separately.
WEBHOOK_METRICS: dict[str, str] = {
    "step_count": "steps",
    "heart_rate": "heart_rate",
    "resting_heart_rate": "resting_hr",
    "active_energy": "active_energy",
    "basal_energy_burned": "basal_energy",
    "walking_running_distance": "distance_walk",
    "cycling_distance": "distance_cycling",
    "flights_climbed": "flights_climbed",
    "weight_body_mass": "body_mass",
    "body_mass_index": "bmi",
    "body_fat_percentage": "body_fat",
    "lean_body_mass": "lean_body_mass",
    "walking_speed": "walking_speed",
    "walking_step_length": "walking_step_length",
    "walking_double_support_percentage": "walking_double_support",
    "walking_asymmetry_percentage": "walking_asymmetry",
    "apple_walking_steadiness": "walking_steadiness",
    "dietary_energy_consumed": "dietary_energy",
    "dietary_protein": "dietary_protein",
    "dietary_carbohydrates": "dietary_carbs",
    "dietary_fat_total": "dietary_fat",
    "headphone_audio_exposure": "headphone_audio",
}
WEBHOOK_SLEEP = "sleep_analysis"

# Sleep stages: stored category value, report label and webhook field. The webhook field
# order fixes each synthetic interval's minute offset after 22:00 UTC (core 0 ... inBed 5).
SLEEP_PREFIX = "HKCategoryValueSleepAnalysis"
SLEEP_STAGES: tuple[tuple[str, str, str], ...] = (
    ("HKCategoryValueSleepAnalysisAsleepCore", "core", "core"),
    ("HKCategoryValueSleepAnalysisAsleepDeep", "deep", "deep"),
    ("HKCategoryValueSleepAnalysisAsleepREM", "rem", "rem"),
    ("HKCategoryValueSleepAnalysisAwake", "awake", "awake"),
    ("HKCategoryValueSleepAnalysisAsleepUnspecified", "asleep", "asleep"),
    ("HKCategoryValueSleepAnalysisInBed", "in_bed", "inBed"),
)
IN_BED = "HKCategoryValueSleepAnalysisInBed"
# Stages whose hours count as sleep in total_sleep_h.
ASLEEP_LABELS: tuple[str, ...] = ("core", "deep", "rem", "asleep")
# Nightly report column order.
STAGE_COLUMNS: tuple[str, ...] = (
    "core_h", "deep_h", "rem_h", "asleep_h", "awake_h", "in_bed_h", "other_h", "total_sleep_h",
)

# The one device whose sleep needs cleaning: it rewrites sessions progressively and
# appends overlapping segments. Compared exactly, trailing spaces included.
PROGRESSIVE_SLEEP_SOURCES: tuple[str, ...] = ("Zepp Life",)
MAX_IN_BED_HOURS = 15

# Body, activity and nutrition report groups.
BODY_METRICS: tuple[str, ...] = ("body_mass", "bmi", "body_fat", "lean_body_mass")
ACTIVITY_METRICS: tuple[str, ...] = ("active_energy", "basal_energy", "distance_walk", "flights_climbed")
NUTRITION_UNITS: dict[str, str] = {
    "dietary_energy": "kcal",
    "dietary_protein": "g",
    "dietary_carbs": "g",
    "dietary_fat": "g",
}

# Identifier prefixes stripped for display.
WORKOUT_TYPE_PREFIX = "HKWorkoutActivityType"
SEX_PREFIX = "HKBiologicalSex"
DATE_OF_BIRTH_KEY = "HKCharacteristicTypeIdentifierDateOfBirth"
SEX_KEY = "HKCharacteristicTypeIdentifierBiologicalSex"

# Export files end with this closing root tag; a file without it was cut off.
EXPORT_ROOT_CLOSE = "</HealthData>"

# Defaults of webhook rows.
DEFAULT_PAYLOAD_SOURCE = "HealthAutoExport"
DEFAULT_WORKOUT_NAME = "Unknown"
