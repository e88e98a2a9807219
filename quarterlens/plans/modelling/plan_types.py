"""Predict an operator's plan type from its name tokens and state."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions.text import fold
from quarterlens.reporting import JobResult, log_report, materialize_with_metrics

# Feature hashing keeps the model size fixed without dropping any tokens.
_NUM_HASH_FEATURES = 1 << 18
# Additive smoothing, with pseudo-counts distributed in proportion to the class priors. Rare tokens,
# mostly proper names, therefore carry little weight without being ignored.
_SMOOTHING = 4.0


def infer_plan_types(operators: DataFrame) -> JobResult:
    """Predict each operator's plan type with naive Bayes and report the test accuracy.

    Labelled operators whose tax id ends in 7, 8 or 9 form the test set; the remaining labelled
    operators form the training set.
    """
    split = (
        F.when(F.isnull("modalidade"), "unlabelled")
        .when(F.substring("cnpj", -1, 1).isin("7", "8", "9"), "test")
        .otherwise("train")
    )
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    df, split_counts = materialize_with_metrics(
        operators.select(
            "cnpj", "modalidade", split.alias("split"), _words().alias("words")
        ),
        train_rows=F.count_if(is_train),
        test_rows=F.count_if(is_test),
    )
    if split_counts["train_rows"]:
        df = _predict(df.filter(is_train), df)
    else:
        df = df.withColumn("predicted", F.lit(None).cast("string"))
    is_correct = (F.col("predicted") == F.col("modalidade")).cast("double")
    predictions, metrics = materialize_with_metrics(
        df.select("cnpj", "modalidade", "split", "predicted"),
        test_accuracy=F.avg(F.when(is_test, is_correct)),
    )
    return JobResult(
        predictions, log_report("infer_plan_types", split_counts | metrics)
    )


def _words() -> Column:
    """Tokenize the normalized operator name and add a token for the state."""
    name_tokens = F.regexp_extract_all(fold("razao_social"), F.lit(r"\p{L}{3,}"), 0)
    return F.array_union(name_tokens, F.array(F.concat_ws("=", F.lit("state"), "uf")))


def _predict(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit with balanced class weights, then predict using thresholds that restore class priors."""
    labels, class_counts = zip(
        *sorted(train_df.groupBy("modalidade").count().collect())
    )
    class_weights = [sum(class_counts) / count for count in class_counts]
    label = F.array_position(F.lit(list(labels)), F.col("modalidade")) - 1
    examples = train_df.withColumns(
        {"label": label, "weight": F.lit(class_weights)[label]}
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, weightCol="weight", thresholds=class_weights
    )
    predictions = classifier.fit(hashing_tf.transform(examples)).transform(
        hashing_tf.transform(df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(labels)
    )
    return label_decoder.transform(predictions)
