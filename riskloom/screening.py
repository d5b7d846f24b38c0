"""Health-screening domain constants: column names, feature recipe and search keywords."""

from riskloom.recipe import Binning, Interaction, Recipe

KEY = "row_id"
LABEL = "is_diabetic"

# Raw measures collected in a screening.
MEASURES = (
    "calories_wk",
    "hrs_exercise_wk",
    "exercise_intensity",
    "annual_income",
    "weight",
)

# The derived features, with the category levels from lowest to highest quartile.
EXERCISE_LEVEL = Interaction("exercise_level", "hrs_exercise_wk", "exercise_intensity")
WEIGHT_BINS = Binning(
    "weight_category", "weight", ("Underweight", "Normal", "Overweight", "Obese")
)
INCOME_BINS = Binning(
    "income_category", "annual_income", ("Low", "Medium-Low", "Medium-High", "High")
)

RECIPE = Recipe(KEY, LABEL, MEASURES, (EXERCISE_LEVEL,), (WEIGHT_BINS, INCOME_BINS))
FEATURES = RECIPE.features

# Dataset mount points, file name keywords that identify a screening dataset, and
# column name keywords that identify its label.
DATA_ROOTS = ("data", "imported/data")
DATASET_KEYWORDS = ("diab", "glucose", "pima")
LABEL_KEYWORDS = ("outcome", "target", "class", "diabetic")
