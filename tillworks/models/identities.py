"""Identity resolution across employee numbers and record ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.components import connected_components
from tillworks.operators.joins import join_lookup
from tillworks.session import checkpoint_dataframe


def persons(flat: DataFrame) -> DataFrame:
    """Map each `chk_emp_num` to a person: a connected component of numbers and record ids that share lines.

    `person_key` is the person's lowest employee number. Record ids are removed from the graph before
    iterating: each is replaced by edges from its employee numbers to the lowest of them.
    """
    pairs = checkpoint_dataframe(
        flat.where("chk_emp_num IS NOT NULL")
        .select("chk_emp_num", "chk_emp_id")
        .distinct()
    )
    record_owners = (
        pairs.where("chk_emp_id IS NOT NULL")
        .groupBy("chk_emp_id")
        .agg(F.min("chk_emp_num").alias("owner"))
    )
    pairs_with_owner = join_lookup(pairs, record_owners, ["chk_emp_id"])
    roots = connected_components(pairs_with_owner.select("chk_emp_num", "owner")).toDF(
        "chk_emp_num", "root"
    )

    employee_numbers = pairs_with_owner.groupBy("chk_emp_num").agg(
        F.expr("count_if(owner = chk_emp_num) AS owned_ids")
    )
    members = employee_numbers.join(roots, "chk_emp_num", "left").withColumn(
        "person_key", F.coalesce("root", "chk_emp_num")
    )
    component_sizes = members.groupBy("person_key").agg(
        F.count("*").alias("num_numbers"), F.sum("owned_ids").alias("num_record_ids")
    )
    return join_lookup(
        members.select("chk_emp_num", "person_key"), component_sizes, ["person_key"]
    )
