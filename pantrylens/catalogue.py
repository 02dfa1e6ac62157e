"""Food catalogue schema and settings shared by all jobs."""

from collections.abc import Iterable

KEY = "_id"
ROW_KEY = "row_id"
NUTRIENT_SUFFIX = "_100g"

# Valid range (inclusive) for an amount per 100 g.
LOWER_BOUND = 0.0
UPPER_BOUND = 1000.0

SLICE_COUNT = 30
CLUSTER_COUNT = 5
CLUSTER_COUNTS_TO_TRY = tuple(range(2, 15))
SEED = 42

# An export starts with these descriptive columns, followed by numbered free-form tag columns
# up to the first nutrient column.
DESCRIPTIVE_COLUMNS = tuple("""
    code url creator created_t created_datetime last_modified_t product_name generic_name quantity
    packaging brands main_category categories origins claims stores countries ingredients_text
    allergens serving_size serving_quantity no_nutrition_data additives_n completeness checked_on
    per_100g_basis
    """.split())
FIRST_NUTRIENT_POSITION = 88

# The nutrient columns of an export, in order.
NUTRIENTS = tuple(name + NUTRIENT_SUFFIX for name in """
    energy_kj energy_kcal energy energy_from_fat fat saturated_fat butyric_acid caproic_acid
    caprylic_acid capric_acid lauric_acid myristic_acid palmitic_acid stearic_acid arachidic_acid
    behenic_acid lignoceric_acid cerotic_acid montanic_acid melissic_acid unsaturated_fat
    monounsaturated_fat omega_9_fat polyunsaturated_fat omega_3_fat omega_6_fat
    alpha_linolenic_acid eicosapentaenoic_acid docosahexaenoic_acid linoleic_acid arachidonic_acid
    gamma_linolenic_acid dihomo_gamma_linolenic_acid oleic_acid elaidic_acid gondoic_acid mead_acid
    erucic_acid nervonic_acid trans_fat cholesterol carbohydrates sugars added_sugars sucrose
    glucose fructose galactose lactose maltose maltodextrins starch polyols erythritol fiber
    soluble_fiber insoluble_fiber proteins casein serum_proteins nucleotides salt added_salt sodium
    alcohol vitamin_a beta_carotene vitamin_d vitamin_e vitamin_k vitamin_c vitamin_b1 vitamin_b2
    vitamin_pp vitamin_b6 vitamin_b9 folates vitamin_b12 biotin pantothenic_acid silica bicarbonate
    potassium chloride calcium phosphorus iron magnesium zinc copper manganese fluoride selenium
    chromium molybdenum iodine caffeine taurine ph fruits_vegetables_nuts
    fruits_vegetables_nuts_dried fruits_vegetables_nuts_estimate
    fruits_vegetables_nuts_estimate_from_ingredients collagen_meat_protein_ratio cocoa chlorophyl
    carbon_footprint carbon_footprint_from_meat_or_fish nutrition_score_fr nutrition_score_uk
    glycemic_index water_hardness choline phylloquinone beta_glucan inositol carnitine sulphate
    nitrate acidity carbohydrates_total
    """.split())

EXPORT_COLUMNS = (
    *DESCRIPTIVE_COLUMNS,
    *(
        f"tag_{position}"
        for position in range(len(DESCRIPTIVE_COLUMNS), FIRST_NUTRIENT_POSITION)
    ),
    *NUTRIENTS,
)


def get_nutrient_columns(
    columns: Iterable[str], suffix: str = NUTRIENT_SUFFIX
) -> list[str]:
    """Return the column names ending in `suffix` (case-sensitive), preserving their order."""
    matches = [name for name in columns if name.endswith(suffix)]
    if not matches:
        raise ValueError(
            f"no column name ends in {suffix!r}, so there are no nutrients to use"
        )
    return matches


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the feature columns of a training table: all columns except the keys."""
    features = [name for name in columns if name not in (KEY, ROW_KEY)]
    if not features:
        raise ValueError("the training table has no feature columns")
    return features


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise a ValueError listing all missing columns, since Spark would only report the first."""
    available = set(columns)
    if missing := [name for name in required if name not in available]:
        raise ValueError(f"{table_name} lacks these columns: {', '.join(missing)}")
