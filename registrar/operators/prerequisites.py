"""Prerequisite trees: validation, postfix tokens and evaluation.

A course's prerequisite is a JSON tree of nodes ``{"@type":"Course",
"courseID":id}`` and ``{"@type":"And"|"Or","terms":[...]}`` (only the part of
the tag after its last dot counts).  Trees are flattened into one row per node
by a small parser inside the row, and then into postfix
tokens: a leaf is its course id; an operator with terms t1..tn gives
post(t1), post(t2), op, post(t3), op, ..., post(tn), op.

Evaluation folds the tokens of a course with a Boolean stack inside one
``aggregate`` expression, so a whole table of (student, course) questions is
answered by joins and a group-by, with no Python.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar.functions import trees as trees_of

# Trees are read in Python workers, which need not have this package on their path.
cloudpickle.register_pickle_by_value(trees_of)

NODES = ("array<struct<path: array<int>, type: string, course_ref: string, n_terms: int, "
         "valid: boolean>>")
# Sorts an operator token after every token of the term it closes.
_AFTER_SUBTREE = 2_147_483_647


def parsed_nodes(tree: Column) -> Column:
    """Every node of a JSON tree, as an array of structs; text that isn't JSON is one bad node.

    A course node needs its id as text, an operator at least one term.
    """
    def parse(trees: pa.Array) -> pa.Array:
        def nodes(text: str) -> list[dict]:
            try:
                todo = [([], trees_of.parse(text))]
            except ValueError:
                todo = [([], None)]
            found = []
            while todo:
                path, node = todo.pop()
                node = node if isinstance(node, dict) else {}
                tag, ref, terms = node.get("@type"), node.get("courseID"), node.get("terms")
                kind = tag.rpartition(".")[2] if isinstance(tag, str) else None
                ref = ref if isinstance(ref, str) else None
                terms = terms if isinstance(terms, list) else []
                found.append({"path": path, "type": kind, "course_ref": ref, "n_terms": len(terms),
                              "valid": ref is not None if kind == "Course"
                              else kind in ("And", "Or") and bool(terms)})
                if kind in ("And", "Or"):
                    todo += [([*path, i], term) for i, term in enumerate(terms)]
            return found

        kind = pa.list_(pa.struct([("path", pa.list_(pa.int32())), ("type", pa.string()),
                                   ("course_ref", pa.string()), ("n_terms", pa.int32()),
                                   ("valid", pa.bool_())]))
        return pa.array([nodes(t) for t in trees.to_pylist()], kind)

    return F.arrow_udf(parse, NODES, F.ArrowUDFType.SCALAR)(tree)


def tree_nodes(trees: DataFrame) -> DataFrame:
    """Every node of every tree.

    ``trees`` has ``course_id`` and ``prerequisite`` (JSON, not null).  Returns
    (course_id, path array<int>, type, course_ref, n_terms, valid), where
    ``path`` lists 0-based term positions from the root.
    """
    return (trees.select("course_id", F.explode(parsed_nodes(F.col("prerequisite"))).alias("node"))
            .select("course_id", "node.*"))


def without_courses(tree: Column, gone: Column) -> Column:
    """A JSON tree without the leaves that name one of the ``gone`` ids; null if nothing is left."""
    def prune(trees: pa.Array, gone: pa.Array) -> pa.Array:
        left = [trees_of.prune(trees_of.parse(t), lambda leaf, ids=set(ids): leaf.get("courseID") in ids) if t and ids else None
                for t, ids in zip(trees.to_pylist(), gone.to_pylist())]
        return pa.array([trees_of.dump(t) if t else None for t in left], pa.string())

    return F.when(gone.isNull(), tree).otherwise(
        F.arrow_udf(prune, "string", F.ArrowUDFType.SCALAR)(tree, gone))


def tree_shape(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per course: whether its tree is malformed, and its distinct leaf edges.

    ``nodes`` is the output of :func:`tree_nodes`.  Returns ``(bad, edges)``:
    ``bad`` holds (course_id) of malformed trees; ``edges`` holds distinct
    (course_id, prerequisite_id) leaf references.
    """
    bad = nodes.filter(~F.col("valid")).select("course_id").distinct()
    edges = (nodes.filter(F.col("type") == "Course")
             .select("course_id", F.col("course_ref").alias("prerequisite_id")).distinct())
    return bad, edges


def postfix_tokens(nodes: DataFrame) -> DataFrame:
    """Postfix token rows (course_id, pos, op, prerequisite_id) from tree nodes."""
    leaves = (nodes.filter(F.col("type") == "Course")
              .select("course_id", F.col("path").alias("sort_key"), F.lit("COURSE").alias("op"),
                      F.col("course_ref").alias("prerequisite_id")))
    operators = (nodes.filter(F.col("type").isin("And", "Or") & (F.col("n_terms") >= 2))
                 .select("course_id", "path", "type",
                         F.explode(F.sequence(F.lit(1), F.col("n_terms") - 1)).alias("term"))
                 .select("course_id",
                         F.concat("path", F.array(F.col("term"), F.lit(_AFTER_SUBTREE)))
                         .alias("sort_key"),
                         F.upper("type").alias("op"),
                         F.lit(None).cast("string").alias("prerequisite_id")))
    order = Window.partitionBy("course_id").orderBy("sort_key")
    return (leaves.unionByName(operators)
            .withColumn("pos", F.row_number().over(order).cast("int"))
            .select("course_id", "pos", "op", "prerequisite_id"))


def flatten(trees: DataFrame) -> DataFrame:
    """Postfix tokens straight from (course_id, prerequisite) trees."""
    return postfix_tokens(tree_nodes(trees))


def fold_postfix(tokens: Column) -> Column:
    """Evaluate sorted tokens ``array<struct<pos, op, value>>`` with a stack.

    COURSE pushes its value, AND/OR pop two and push the result, NONE (a
    pruned leaf) pushes null.  An operator with one null operand returns the
    other, so a pruned leaf drops out of its operator.  The result is the
    single value left; a tree that pruned to nothing (null) counts as met.
    """
    empty = F.array().cast("array<boolean>")

    def step(stack: Column, token: Column) -> Column:
        op = token.getField("op")
        n = F.size(stack)
        a = F.element_at(stack, F.greatest(n - 1, F.lit(1)))
        b = F.element_at(stack, F.greatest(n, F.lit(1)))
        rest = F.slice(stack, 1, F.greatest(n - 2, F.lit(0)))
        combined = (F.when(a.isNull(), b).when(b.isNull(), a)
                    .when(op == "AND", a & b).otherwise(a | b))
        return (F.when(op.isin("COURSE", "NONE"), F.concat(stack, F.array(token.getField("value"))))
                .otherwise(F.concat(rest, F.array(combined))))

    result = F.aggregate(tokens, empty, step)
    return F.coalesce(F.element_at(result, -1), F.lit(True))


def tree_met(tokens: Column, passed_courses: Column) -> Column:
    """Whether a tree (sorted tokens with the courses they name) is met by the courses passed; null without a tree."""
    done = F.coalesce(passed_courses, F.array().cast("array<string>"))

    def valued(t: Column) -> Column:
        return F.struct(t.getField("pos").alias("pos"), t.getField("op").alias("op"),
                        F.when(t.getField("op") == "COURSE",
                               F.array_contains(done, t.getField("prerequisite_id")))
                        .alias("value"))

    return F.when(tokens.isNotNull(), fold_postfix(F.transform(tokens, valued)))


# Courses whose token arrays are broadcast to the question side; above this the
# arrays are joined by course id with a shuffle.
DEFAULT_BROADCAST_COURSES = 500_000


def course_token_arrays(tokens: DataFrame) -> DataFrame:
    """(course_id, tokens array<struct<pos, op, prerequisite_id>>) in postfix order."""
    return (tokens.groupBy("course_id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "op", "prerequisite_id")))
                 .alias("tokens")))


def evaluate(questions: DataFrame, tokens: DataFrame, passed: DataFrame,
             broadcast_courses: int = DEFAULT_BROADCAST_COURSES) -> DataFrame:
    """Answer (student_id, course_id) questions for courses that have tokens.

    ``passed`` holds (student_id, course_id) of passed courses.  Returns
    (student_id, course_id, met) for each question whose course has a tree.

    Each question meets its course's token array (one row per course, bounded
    by the catalogue: broadcast when a count shows it is small) and its
    student's passed-course array (bounded by the catalogue too), and the tree
    is folded inside the row, so the only shuffle is the one on student id.
    """
    q = questions.select("student_id", "course_id").distinct()
    arrays = course_token_arrays(tokens)
    if arrays.count() <= broadcast_courses:
        arrays = F.broadcast(arrays)
    held = (passed.groupBy("student_id")
            .agg(F.collect_set("course_id").alias("passed_courses")))
    return (q.join(arrays, "course_id")
            .join(held, "student_id", "left")
            .select("student_id", "course_id",
                    tree_met(F.col("tokens"), F.col("passed_courses")).alias("met")))
