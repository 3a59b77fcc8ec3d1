"""Machine tool signals and their roles in the OEE calculation."""

# Planned time contains operating time, which contains productive time.
PRODUCTIVE_STATES = ("serial_production", "program_running")
IDLE_STATES = ("warm_up", "program_trial", "manual_mode", "powered_on")
DOWNTIME_STATES = (
    "setup",
    "quality_inspection",
    "scheduled_break",
    "cleaning",
    "maintenance",
    "no_workpiece",
    "no_program",
    "no_tool",
    "no_drawing",
    "repair",
    "breakdown",
    "emergency_stop",
)
OPERATING_STATES = PRODUCTIVE_STATES + IDLE_STATES
LOSS_STATES = IDLE_STATES + DOWNTIME_STATES
STATES = OPERATING_STATES + DOWNTIME_STATES
TIME_BUCKETS = {
    "productive": PRODUCTIVE_STATES,
    "operating": OPERATING_STATES,
    "planned": STATES,
}

# Not part of OEE, but candidate features.
AUXILIARY_SIGNALS = ("coolant_on", "clock_drift", "pallet_change")
# Ratios computed by the telemetry server. They are stored but never summed.
SERVER_RATIOS = ("performance", "availability")
SIGNALS = STATES + AUXILIARY_SIGNALS + SERVER_RATIOS

# Telemetry has no scrap data, so the OEE quality factor is a constant.
QUALITY = 0.95
MS_PER_HOUR = 3_600_000

# Maps names in Russian-language tag catalogues to the canonical state and server ratio names.
RUSSIAN_NAMES = {
    "Серийное производство": "serial_production",
    "Программа выполняется": "program_running",
    "Прогрев станка": "warm_up",
    "Отработка программы": "program_trial",
    "Ручной режим": "manual_mode",
    "Станок включен": "powered_on",
    "Наладка": "setup",
    "Контроль ОТК": "quality_inspection",
    "Регламентированный перерыв": "scheduled_break",
    "Уборка оборудования": "cleaning",
    "Сервисное обслуживание": "maintenance",
    "Отсутствие заготовки": "no_workpiece",
    "Отсутствие программы": "no_program",
    "Отсутствие инструмента": "no_tool",
    "Отсутствие КД/модели": "no_drawing",
    "Ремонтные работы": "repair",
    "Авария": "breakdown",
    "Аварийная остановка": "emergency_stop",
    "Производительность": "performance",
    "Доступность": "availability",
}

# Series keys: the columns that identify a daily time series.
Keys = tuple[str, ...]
PLANT_KEYS: Keys = ("plant_id",)
MACHINE_KEYS: Keys = ("machine_id",)
FLEET_KEYS: Keys = ()
# Plant ID that a single-site deployment uses for its machines and its fleet-wide forecast.
SITE_ID = 1
