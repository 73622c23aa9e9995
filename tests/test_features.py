"""Hand-computed test cases for the feature recipe, imputation, binning, scaling and encoding."""

import pytest
from pyspark.sql.functions import col, isnull, lit

from plimsoll.functions.binning import bin_label
from plimsoll.models.inputs import INPUTS, InputEncoder
from plimsoll.models.recipe import FeatureRecipe, FittedRecipe, derive_batch_features
from plimsoll.operators import columns, encode, impute, scale
from plimsoll.operators.bands import with_equal_width_bins
from plimsoll.schema import FAMILY_KEY, FEATURES, ID, LABEL
from plimsoll.session import create_small_dataframe
from plimsoll.settings import MAX_INPUTS
from tests.support import PASSENGER_SCHEMA, TEN_PASSENGERS, column, limits


@pytest.fixture(scope="module")
def ten(spark):
    return create_small_dataframe(spark, TEN_PASSENGERS, PASSENGER_SCHEMA)


@pytest.fixture(scope="module")
def recipe(ten):
    return FeatureRecipe().fit(ten)


def make_numeric_df(spark, *values):
    return create_small_dataframe(
        spark, enumerate(values), "passenger_id int, x double"
    )


def test_recipe_imputes_before_deriving_features(ten, recipe):
    features_df = recipe.transform(ten)
    expected_titles = [
        "Mr",
        "Mrs",
        "Miss",
        "Miss",
        "Mr",
        "Mr",
        "Master",
        "Mrs",
        "Rare",
        None,
    ]
    assert column(features_df, "title") == expected_titles
    assert column(features_df, "age") == [20, 35, 18, 18, 31, 25.5, 12, 60, None, 40]
    assert "".join(column(features_df, "cabin_letter")) == "UUBCUUFFUU"
    assert "".join(column(features_df, "embarked")) == "SSCCCCSSCQ"
    assert column(features_df, "age_sex")[6:9] == [
        "Child_male",
        "Middle_female",
        "nan_male",
    ]
    assert column(features_df, "fare_per_person")[6:] == [7.5, 7.5, 601, 30]
    assert recipe.fare_quartiles == [12.25, 30, 45]


def test_recipe_handles_missing_cabin_column(ten, recipe):
    assert set(column(recipe.transform(ten.drop("cabin")), "cabin_letter")) == {"U"}


def test_recipe_keeps_nulls_when_no_imputation_statistic_exists(spark):
    nulls_df = create_small_dataframe(spark, [(1, 0, *[None] * 10)], PASSENGER_SCHEMA)
    row = derive_batch_features(nulls_df).select(*FEATURES).first().asDict()
    non_null = {name: value for name, value in row.items() if value is not None}
    assert non_null == {"is_alone": 0, "cabin_letter": "U", "family_survival": 0.5}


def test_family_size_is_null_on_integer_overflow(ten, recipe):
    overflow_df = ten.withColumn("sibsp", lit(2**31 - 1))
    assert set(column(recipe.transform(overflow_df), "family_size")) == {None}


def test_reloaded_recipe_transforms_single_row_same_as_batch(ten, recipe, tmp_path):
    recipe.save(str(tmp_path / "recipe"))
    loaded = FittedRecipe.load(str(tmp_path / "recipe"))
    id_filter = col(ID) == 6
    assert (
        loaded.transform(ten.filter(id_filter)).first()
        == recipe.transform(ten).filter(id_filter).first()
    )


def test_fare_imputation_falls_back_to_class_median(ten):
    tiers = {"class_port": ["pclass", "embarked"], "class": ["pclass"]}
    imputed_row = (
        impute.fill_with_group_medians(ten, "fare", tiers).filter(col(ID) == 10).first()
    )
    assert (imputed_row.fare, imputed_row.filled_from) == (8, "class")


def test_bins_are_left_open_and_right_closed(spark):
    binned = make_numeric_df(spark, 0, 25, 25.5, 50, 51, None).withColumn(
        "x", bin_label(col("x"), (0, 25, 50))
    )
    assert column(binned, "x") == [None, "(0, 25]", "(25, 50]", "(25, 50]", None, None]


def test_constant_column_maps_to_first_bin(spark):
    row = with_equal_width_bins(make_numeric_df(spark, 7, 7), {"x": 4}).first()
    assert (row.x_band, row.x_low, row.x_high) == (1, 7, 7)


def test_scaling_uses_population_stddev_and_interpolated_quartiles(spark):
    df = make_numeric_df(spark, 1, 2, 3, 10)
    assert scale.learn_standard_scales(df, ["x"])["x"] == pytest.approx((4, 3.535534))
    assert scale.learn_robust_scales(df, ["x"])["x"] == (2.5, 3)


def test_column_with_zero_iqr_or_stddev_is_only_centred(spark):
    assert scale.learn_robust_scales(make_numeric_df(spark, *[0] * 7, 1), ["x"])[
        "x"
    ] == (0, 1)
    assert (
        scale.learn_standard_scales(make_numeric_df(spark, *[0.1] * 30), ["x"])[
            "x"
        ].spread
        == 1
    )


def test_target_encoding_uses_default_rate_for_singleton_families(ten):
    encoded_df = encode.target_encode(
        ten, encode.learn_group_rates(ten, FAMILY_KEY, LABEL)
    )
    assert column(encoded_df, "group_rate") == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        1,
        1,
        0.5,
        0.5,
    ]


def test_columns_are_selected_by_presence_and_type(ten):
    assert columns.select_present(ten, ["fare", "absent", "sex"]).columns == [
        "fare",
        "sex",
    ]
    mixed_types_df = ten.select("sex", "age", isnull("age").alias("unknown"), "parch")
    assert columns.numeric_columns(mixed_types_df) == ["age", "parch"]


def test_align_columns_is_case_sensitive(spark):
    batch_df = spark.range(1).select(
        lit(1).alias("sex_male"), lit(2).alias("sex_Male"), "id"
    )
    aligned_df = columns.align_columns(batch_df, ["sex_Male", "sex_MALE", "sex_male"])
    assert aligned_df.columns == ["sex_Male", "sex_MALE", "sex_male"]
    assert tuple(aligned_df.first()) == (2, 0, 1)


def test_encoder_sorts_categories_and_encodes_unseen_as_zeros(spark):
    schema = "passenger_id int, size int, port string, x double"
    train_df = create_small_dataframe(
        spark, [(1, 10, "b", 1), (2, 2, None, 4), (3, 2, "B", None)], schema
    )
    test_df = create_small_dataframe(
        spark, [(1, 10, None, None), (2, None, "z", 7)], schema
    )
    encoder = InputEncoder(["size", "port"], ["x"]).fit(train_df)
    names = [
        "cat__size_2",
        "cat__size_10",
        "cat__port_B",
        "cat__port_b",
        "cat__port_nan",
        "num__x",
    ]
    assert encoder.input_names == names
    assert column(encoder.transform(test_df), INPUTS) == [
        [0, 1, 0, 0, 1, 2.5],
        [0, 0, 0, 0, 0, 7],
    ]
    entries = sorted(map(tuple, encoder.entries(test_df, [ID]).collect()))
    assert entries == [(1, 1, 1), (1, 4, 1), (1, 5, 2.5), (2, 5, 7)]

    dummy_encoder = InputEncoder(["size", "port"], [], drop_first=True).fit(train_df)
    assert column(dummy_encoder.transform(test_df), INPUTS) == [[1, 0], [0, 0]]


def test_encoder_raises_instead_of_truncating_above_max_inputs(spark, ten):
    with limits(spark, {MAX_INPUTS: 5}), pytest.raises(
        ValueError, match="more than 5 model inputs"
    ):
        InputEncoder(["full_name"], []).fit(ten)
