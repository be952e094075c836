"""Column names, labels and thresholds shared by the feeds and reports."""

# The footfall cube stores each day's deduplicated total under this hour, and the deduplicated
# union of a modality's segments under this name. Both are non-additive and cannot be derived by summing.
WHOLE_DAY_HOUR = 25
ALL = "All"

MOVEMENTS = (
    ALL,
    "Pedestrians",
    "Car_City",
    "Non_Pedestrians",
    "Car_Highway",
    "Cyclists",
)
MOVEMENT_GROUPS = (ALL, "Pedestrians", "Non_Pedestrians")
VISITATIONS = (ALL, "Residents", "Workers", "Transient")

POPULATION = "extrapolated_users_2"
PAS = "extrapolated_number_of_users"
OTS = "extrapolated_number_of_eye_contacts"
WEIGHTED_IMPRESSIONS = "extrapolated_number_of_eye_contacts_weighted"

# The three published KPIs: people passing, people at screen and opportunities to see.
KPIS = {"population": POPULATION, "pas": PAS, "ots": OTS}

# Metrics whose daily totals are validated against their hourly values, with labels, in display order.
QA_METRICS = {
    "dwell_time": "Dwell Time",
    "extrapolated_number_of_signals": "Ext Signals",
    "extrapolated_signals_2": "Ext Signals 2",
    "number_of_eye_contacts": "Eye Contacts",
    "number_of_eye_contacts_weighted": "Eye Contacts Weighted",
    WEIGHTED_IMPRESSIONS: "Impressions Weighted",
    "extrapolated_number_of_eye_contacts_weighted_2": "Impressions Weighted 2",
    "number_of_signals": "Signals",
    "number_of_users": "Users",
    PAS: "People at Screen",
    POPULATION: "Population",
    OTS: "Opportunity to See",
}

GENDERS = {"M": "Male", "F": "Female"}

# Marketing age brackets, youngest first, mapped to the census age bands they aggregate.
AGE_BRACKETS = {
    "Under 18": tuple(str(age) for age in range(18)),
    "18-24": ("18", "19", "20_24"),
    "25-34": ("25_29", "30_34"),
    "35-44": ("35_39", "40_44"),
    "45-54": ("45_49", "50_54"),
    "55-64": ("55_59", "60_64"),
    "65+": ("65_69", "70_74", "75_79", "80_84", "ge_85"),
}
AGE_BANDS = tuple(band for bands in AGE_BRACKETS.values() for band in bands)

# Source census tables for the class columns, keyed by column prefix.
BREAKDOWNS = {"t9_2_": "Social Grade", "t13_1_": "Occupation", "t14_1_": "Industry"}

# Display labels for the class columns: social grades, occupations and industries.
CLASS_SEGMENTS = {
    "t9_2_pa_reach": "A - Employers & managers",
    "t9_2_pb_reach": "B - Higher professional",
    "t9_2_pc_reach": "C - Lower professional",
    "t9_2_pd_reach": "D - Non-manual",
    "t9_2_pe_reach": "E - Manual skilled",
    "t9_2_pf_reach": "F - Semi-skilled",
    "t9_2_pg_reach": "G - Unskilled",
    "t9_2_ph_reach": "H - Own account workers",
    "t9_2_pi_reach": "I - Farmers",
    "t9_2_pj_reach": "J - Agricultural workers",
    "t9_2_pz_reach": "Z - Other / unknown",
    "t13_1_mdsot_reach": "Managers, directors & senior officials",
    "t13_1_pot_reach": "Professional occupations",
    "t13_1_aptot_reach": "Associate professional & technical",
    "t13_1_asot_reach": "Administrative & secretarial",
    "t13_1_stot_reach": "Skilled trades",
    "t13_1_closot_reach": "Caring, leisure & other service",
    "t13_1_scsot_reach": "Sales & customer service",
    "t13_1_ppmot_reach": "Process, plant & machine operatives",
    "t13_1_eot_reach": "Elementary occupations",
    "t13_1_nst_reach": "Not stated",
    "t14_1_afft_reach": "Agriculture, forestry & fishing",
    "t14_1_bct_reach": "Building & construction",
    "t14_1_mit_reach": "Manufacturing",
    "t14_1_ctt_reach": "Commerce & trade",
    "t14_1_tct_reach": "Transport & communications",
    "t14_1_pat_reach": "Public administration",
    "t14_1_pst_reach": "Professional services",
    "t14_1_otht_reach": "Other industries",
}

# Chart labels for travel modes and place categories. Unmapped names are displayed unchanged.
TRAVEL_MODE_LABELS = {"Car_City": "Car (city)", "Car_Highway": "Car (highway)"}
CATEGORY_LABELS = {
    "Colleges, Universities, Professional Schools, and Junior Colleges": "Colleges & universities",
    "Bank": "Banks",
    "Museums and Art Galleries": "Museums & galleries",
    "HEALTHY AUDIENCE": "Healthy audience",
    "Radio, Television, Consumer Electronics, and Music Stores": "Radio, TV & electronics",
    "Motor Vehicle Dealers (New and Used)": "Car dealers",
    "Eating Places/Restaurants": "Restaurants",
    "Drinks_Out": "Drinks out",
}

CATEGORY = "brand_affinity_category_name"
AFFINITY_INDEX = "brand_affinity_index"
NATIONAL_AVERAGE_INDEX = 100

# The supplier sends placeholder zeros when its panel is too small. Values below these thresholds are treated as such.
ZERO_AFFINITY = 0.001
ZERO_PROFILE = 0.01

# Maximum number of data rows in a spreadsheet, excluding the header. Further rows are silently truncated.
MAX_SPREADSHEET_ROWS = 1_048_575


def age_column(band: str, gender: str) -> str:
    """Return the feed's column name for an age band and gender. Pass ``t`` for either to get the total."""
    return f"t1_1age{band}{gender.lower()}_reach"
