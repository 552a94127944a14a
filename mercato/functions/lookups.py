"""Fixed lookups: Brazilian states, macro-regions and weather codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Macro-region of each of the 27 state codes.
REGIONS = {
    "North": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Northeast": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Central-West": ["DF", "GO", "MS", "MT"],
    "Southeast": ["ES", "MG", "RJ", "SP"],
    "South": ["PR", "RS", "SC"],
}

# Full Portuguese name of each state code.
STATE_NAMES = {
    "AC": "Acre", "AL": "Alagoas", "AM": "Amazonas", "AP": "Amapá", "BA": "Bahia",
    "CE": "Ceará", "DF": "Distrito Federal", "ES": "Espírito Santo", "GO": "Goiás",
    "MA": "Maranhão", "MG": "Minas Gerais", "MS": "Mato Grosso do Sul", "MT": "Mato Grosso",
    "PA": "Pará", "PB": "Paraíba", "PE": "Pernambuco", "PI": "Piauí", "PR": "Paraná",
    "RJ": "Rio de Janeiro", "RN": "Rio Grande do Norte", "RO": "Rondônia", "RR": "Roraima",
    "RS": "Rio Grande do Sul", "SC": "Santa Catarina", "SE": "Sergipe", "SP": "São Paulo",
    "TO": "Tocantins",
}

STATE_CODES = sorted(STATE_NAMES)

# WMO weather-code ranges and the category each range maps to.
WEATHER_CODE_RANGES = [
    (0, 0, "clear"), (1, 3, "cloudy"), (45, 48, "fog"), (51, 55, "drizzle"),
    (61, 65, "rain"), (71, 77, "snow"), (80, 82, "showers"), (95, 99, "thunderstorm"),
]

# Lead origins observed in the marketing extract.
LEAD_ORIGINS = ["organic_search", "paid_search", "social", "unknown", "direct_traffic",
                "email", "referral", "other", "display", "other_publicities"]

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved"]

PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_of(state) -> Column:
    """Macro-region of a state code; 'Unknown' for anything else."""
    s = _col(state)
    out = None
    for region, codes in REGIONS.items():
        out = (F.when(s.isin(codes), F.lit(region)) if out is None
               else out.when(s.isin(codes), F.lit(region)))
    return out.otherwise(F.lit("Unknown"))


def state_name_of(state) -> Column:
    """Portuguese state name; 'Unknown' for codes outside the 27."""
    mapping = F.create_map(*[F.lit(x) for kv in sorted(STATE_NAMES.items()) for x in kv])
    return F.coalesce(F.element_at(mapping, _col(state)), F.lit("Unknown"))


def weather_category_of(code) -> Column:
    """Weather category of a WMO code; 'unknown' for other codes and NULL."""
    c = _col(code)
    out = None
    for lo, hi, name in WEATHER_CODE_RANGES:
        cond = c.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("unknown"))


# Terms of WMO code table 4677 (present weather) for the codes that a daily forecast carries.
WEATHER_CODE_DESCRIPTIONS = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast",
    45: "Fog", 48: "Depositing rime fog",
    51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle",
    56: "Light freezing drizzle", 57: "Dense freezing drizzle",
    61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain",
    66: "Light freezing rain", 67: "Heavy freezing rain",
    71: "Slight snow fall", 73: "Moderate snow fall", 75: "Heavy snow fall", 77: "Snow grains",
    80: "Slight rain showers", 81: "Moderate rain showers", 82: "Violent rain showers",
    85: "Slight snow showers", 86: "Heavy snow showers",
    95: "Thunderstorm", 96: "Thunderstorm with slight hail", 99: "Thunderstorm with heavy hail",
}


def weather_description_of(code) -> Column:
    """Description of a WMO weather code; 'Other' for codes without one."""
    mapping = F.create_map(*[F.lit(x) for kv in WEATHER_CODE_DESCRIPTIONS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, _col(code)), F.lit("Other"))
