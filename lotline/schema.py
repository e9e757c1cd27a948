"""Input table schemas and the column groups that control how each attribute is cleaned and used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

YEARS = (2016, 2017)
SCORING_MONTHS = (10, 11, 12)

# Prediction target for all models: ln(estimate) - ln(sale price).
LABEL = "logerror"

# Composite key for a sale: the year of its source file and its row position in that file.
SALE_KEY = ("source_year", "row_id")

# Parcel attributes, in the column order of the property tables and raw files.
ATTRIBUTES = (
    "airconditioningtypeid",
    "architecturalstyletypeid",
    "basementsqft",
    "bathroomcnt",
    "bedroomcnt",
    "buildingclasstypeid",
    "buildingqualitytypeid",
    "calculatedbathnbr",
    "decktypeid",
    "finishedfloor1squarefeet",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "finishedsquarefeet13",
    "finishedsquarefeet15",
    "finishedsquarefeet50",
    "finishedsquarefeet6",
    "fips",
    "fireplacecnt",
    "fullbathcnt",
    "garagecarcnt",
    "garagetotalsqft",
    "heatingorsystemtypeid",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "poolcnt",
    "poolsizesum",
    "pooltypeid10",
    "pooltypeid2",
    "pooltypeid7",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "rawcensustractandblock",
    "regionidcity",
    "regionidcounty",
    "regionidneighborhood",
    "regionidzip",
    "roomcnt",
    "storytypeid",
    "threequarterbathnbr",
    "typeconstructiontypeid",
    "unitcnt",
    "yardbuildingsqft17",
    "yardbuildingsqft26",
    "yearbuilt",
    "numberofstories",
    "fireplaceflag",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "assessmentyear",
    "landtaxvaluedollarcnt",
    "taxamount",
    "taxdelinquencyyear",
    "censustractandblock",
)

LIVING_AREA = "calculatedfinishedsquarefeet"
LAND_USE = "propertylandusetypeid"
ZIP = "regionidzip"
COORDINATES = ("latitude", "longitude")
REGIONS = ("regionidzip", "regionidcity", "regionidneighborhood")

TEXT_ATTRIBUTES = ("propertycountylandusecode", "propertyzoningdesc", "fireplaceflag")
NUMERIC_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in TEXT_ATTRIBUTES)

# Attributes whose missing values are assumed to be typical and are imputed with the mean.
MEAN_IMPUTED_ATTRIBUTES = (
    "latitude",
    "longitude",
    "rawcensustractandblock",
    "censustractandblock",
    "regionidzip",
    "regionidcity",
    "regionidneighborhood",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "lotsizesquarefeet",
    "yearbuilt",
    "assessmentyear",
    "taxdelinquencyyear",
    "propertylandusetypeid",
)

# For all other numeric attributes, null means "none": fill with 0 or the attribute's own "none" code.
NONE_CODES = {"airconditioningtypeid": 5.0, "heatingorsystemtypeid": 13.0}
CONSTANT_FILL_VALUES = {
    name: NONE_CODES.get(name, 0.0)
    for name in NUMERIC_ATTRIBUTES
    if name not in MEAN_IMPUTED_ATTRIBUTES
}

# Attributes excluded from scoring because of their low importance in the tree models.
MINOR_ATTRIBUTES = (
    "architecturalstyletypeid",
    "finishedsquarefeet12",
    "finishedsquarefeet13",
    "fips",
    "regionidcounty",
    "storytypeid",
    "fireplaceflag",
)
SCORING_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in MINOR_ATTRIBUTES)

# Divisors for rescaling stored values: coordinates are in microdegrees, and census IDs are very large numbers.
UNIT_DIVISORS = {
    "latitude": 1e6,
    "longitude": 1e6,
    "rawcensustractandblock": 1e6,
    "censustractandblock": 1e12,
}

# Skewed attributes that are log-transformed for the models.
LOG_ATTRIBUTES = (
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "taxamount",
    "lotsizesquarefeet",
    "calculatedfinishedsquarefeet",
    "censustractandblock",
)

# Columns whose per-region means are used as features.
REGION_MEASURES = (
    "structuretaxvaluedollarcnt",
    "taxamount",
    "lotsizesquarefeet",
    "calculatedfinishedsquarefeet",
    "landtaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "yearbuilt",
    LABEL,
)

# Numerator and denominator of each ratio feature.
RATIOS = (
    ("calculatedfinishedsquarefeet", "lotsizesquarefeet"),
    ("taxvaluedollarcnt", "taxamount"),
    ("landtaxvaluedollarcnt", "taxvaluedollarcnt"),
    ("taxamount", "structuretaxvaluedollarcnt"),
    ("structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"),
    ("bedroomcnt", "bathroomcnt"),
    ("calculatedfinishedsquarefeet", "roomcnt"),
    ("roomcnt", "bedroomcnt"),
)


def _property_schema(numeric_type: DataType) -> StructType:
    fields = [
        StructField(name, StringType() if name in TEXT_ATTRIBUTES else numeric_type)
        for name in ATTRIBUTES
    ]
    return StructType([StructField("parcelid", LongType()), *fields])


PROPERTY_FILE_SCHEMA = _property_schema(FloatType())
PROPERTY_TABLE_SCHEMA = _property_schema(DoubleType())

TRANSACTION_FILE_SCHEMA = StructType(
    [
        StructField("parcelid", LongType()),
        StructField(LABEL, DoubleType()),
        StructField("transactiondate", DateType()),
    ]
)
TRANSACTION_TABLE_SCHEMA = StructType(
    [StructField("row_id", LongType()), *TRANSACTION_FILE_SCHEMA]
)
