"""The corpus operators as commands from Parquet to Parquet: `python -m latebell.llm <command> --help`."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from latebell.llm import language_id, warc
from latebell.llm.bpe import Vocabulary, decode_to_text, encode_text
from latebell.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from latebell.llm.html_extraction import infer_templates, extract_main_texts
from latebell.llm.mixing import MAX_EPOCHS, mix_sources, mixing_plan, named_weights
from latebell.llm.near_dedup import drop_near_duplicates, near_duplicates
from latebell.llm.neighbours import SearchSettings, VectorSearch
from latebell.llm.shingles import Resemblance
from latebell.llm.substring_dedup import remove_repeats
from latebell.llm.suffix_trees import Windows
from latebell.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from latebell.session import build_session
from latebell.sources.sinks import write_table


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC archives with an index."""
    warc.write_archives(spark.read.parquet(args.input), args.output, args.date)


def index(spark: SparkSession, args: Namespace) -> None:
    """Add an index to a folder that has only archives/*.warc.gz."""
    warc.index_archives(spark, args.folder)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Read chosen pages from an indexed archive folder, as UTF-8."""
    pages = warc.read_index(spark, args.input).where(
        "record_type IN ('response', 'revisit')"
    )
    payloads = warc.read_payloads(pages.where(args.where), args.input)
    write_table(
        payloads.selectExpr(
            "page_id", "url", "make_valid_utf8(string(payload)) AS html"
        ),
        args.output,
    )


def templates(spark: SparkSession, args: Namespace) -> None:
    """Deduce the template of each host, for extracting later crawls."""
    write_table(infer_templates(spark.read.parquet(args.input)), args.output)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the article of each page. The result has a doc_id, so the commands for documents can read it."""
    known = spark.read.parquet(args.templates) if args.templates else None
    articles = extract_main_texts(spark.read.parquet(args.input), known)
    write_table(articles.withColumnRenamed("page_id", "doc_id"), args.output)


def learn_languages(spark: SparkSession, args: Namespace) -> None:
    """Fit and store a language model on documents with a column lang."""
    model = language_id.fit_language_model(
        spark.read.parquet(args.input), args.sample_rows, args.sample_chars
    )
    language_id.write_language_model(spark, model, args.output)


def identify(spark: SparkSession, args: Namespace) -> None:
    """Add each document's language with its score and spans, or keep only the documents in some languages."""
    docs = spark.read.parquet(args.input)
    model = language_id.read_language_model(spark, args.model)
    if args.keep is None:
        write_table(
            docs.withColumn(
                "language", language_id.detect_language(F.col("text"), model)
            ),
            args.output,
        )
    elif unknown := set(args.keep) - set(model.languages):
        raise ValueError(f"the model knows {model.languages}, not {sorted(unknown)}")
    else:
        write_table(
            language_id.filter_by_language(
                docs, model, args.keep or None, args.min_score
            ),
            args.output,
        )


def exact_dedup(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the documents that are equal but for white space."""
    operator = exact_duplicates if args.decisions else drop_exact_duplicates
    write_table(operator(spark.read.parquet(args.input)), args.output)


def near_dedup(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the documents that are chained by sharing most of their shingles."""
    operator = near_duplicates if args.decisions else drop_near_duplicates
    write_table(
        operator(
            spark.read.parquet(args.input),
            Resemblance(args.shingle_words, args.percent),
        ),
        args.output,
    )


def substring_dedup(spark: SparkSession, args: Namespace) -> None:
    """Cut out the passages that a document with a smaller id has as well."""
    windows = Windows(args.words, min(args.words, Windows.seed_words))
    write_table(remove_repeats(spark.read.parquet(args.input), windows), args.output)


def mix(spark: SparkSession, args: Namespace) -> None:
    """Repeat or leave out documents until their sources have the given weights."""
    operator = mixing_plan if args.decisions else mix_sources
    docs = spark.read.parquet(args.input)
    weights = named_weights(dict(args.weights), args.others)
    write_table(
        operator(docs, weights, args.share, args.max_epochs, args.seed), args.output
    )


def encode(spark: SparkSession, args: Namespace) -> None:
    """Replace each text by its tokens."""
    tokens = encode_text(F.col("text"), Vocabulary.load(args.vocabulary), args.offsets)
    write_table(
        spark.read.parquet(args.input).withColumn("tokens", tokens).drop("text"),
        args.output,
    )


def decode(spark: SparkSession, args: Namespace) -> None:
    """Turn the tokens that encode wrote into texts again."""
    text = decode_to_text(F.col("tokens.token_ids"), Vocabulary.load(args.vocabulary))
    write_table(
        spark.read.parquet(args.input).withColumn("text", text).drop("tokens"),
        args.output,
    )


def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the profile of lengths in tokens, its quantiles, and what each context limit would keep."""
    histogram = length_histogram(
        spark.read.parquet(args.input), Vocabulary.load(args.vocabulary)
    )
    profile = write_table(length_profile(histogram), f"{args.output}/profile")
    write_table(length_quantiles(profile, args.quantiles), f"{args.output}/quantiles")
    write_table(truncated_totals(profile, args.limits), f"{args.output}/limits")


def search(spark: SparkSession, args: Namespace) -> None:
    """Find the vectors with the largest inner product for each query."""
    vectors = spark.read.parquet(args.vectors)
    queries = spark.read.parquet(args.queries)
    searcher = VectorSearch(
        vectors, queries, args.k, SearchSettings(recall=args.recall)
    )
    write_table(searcher.exact() if args.exact else searcher.approximate(), args.output)


def _weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _add_decisions(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--decisions",
        action="store_true",
        help="write what becomes of each document, not the rows",
    )


def _add_vocabulary(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--vocabulary",
        help="a .tiktoken or .json file; by default the one in TOKENIZER_DIR",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="latebell.llm", description="Training data for language models, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *groups: Callable, paths: Sequence[str] = ("input", "output")
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for name in paths:
            own.add_argument(name)
        for add_to in groups:
            add_to(own)
        return own

    command(archive).add_argument(
        "--date",
        default=warc.DEFAULT_WARC_DATE,
        help="of the crawl, such as %(default)s",
    )
    command(index, paths=["folder"])
    command(fetch).add_argument(
        "--where", default="true", help="an SQL condition on the index, such as on url"
    )
    command(templates)
    command(extract).add_argument(
        "--templates", help="the output of templates; by default they are deduced anew"
    )
    command(exact_dedup, _add_decisions)
    command(substring_dedup).add_argument(
        "--words", type=int, default=Windows.words, help="least length of a passage"
    )
    command(encode, _add_vocabulary).add_argument(
        "--offsets", action="store_true", help="add each token's place"
    )
    command(decode, _add_vocabulary)

    own = command(learn_languages)
    own.add_argument("--sample-rows", type=int, default=language_id.SAMPLE_ROWS)
    own.add_argument("--sample-chars", type=int, default=language_id.SAMPLE_CHARS)

    own = command(identify, paths=["model", "input", "output"])
    own.add_argument(
        "--keep",
        nargs="*",
        metavar="LANG",
        help="without any name: every language of the model",
    )
    own.add_argument(
        "--min-score",
        type=float,
        default=language_id.MIN_SCORE,
        help="for a document to be kept",
    )

    own = command(near_dedup, _add_decisions)
    own.add_argument("--shingle-words", type=int, default=Resemblance.shingle_words)
    own.add_argument(
        "--percent",
        type=int,
        default=Resemblance.percent,
        help="least Jaccard similarity",
    )

    own = command(mix, _add_decisions)
    own.add_argument(
        "--weights", type=_weight, nargs="+", required=True, metavar="SOURCE=WEIGHT"
    )
    own.add_argument(
        "--others",
        type=float,
        default=0.0,
        help="the weight of each source that is not named",
    )
    own.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="the words of the mix per word of the input",
    )
    own.add_argument("--max-epochs", type=int, default=MAX_EPOCHS)
    own.add_argument("--seed", type=int, default=0)

    own = command(count_tokens, _add_vocabulary)
    own.add_argument("--quantiles", type=float, nargs="+", default=[0.5, 0.9, 0.99])
    own.add_argument("--limits", type=int, nargs="+", default=[2048, 8192, 32768])

    own = command(search, paths=["vectors", "queries", "output"])
    own.add_argument("-k", type=int, default=20, help="neighbours per query")
    own.add_argument("--recall", type=float, default=SearchSettings.recall)
    own.add_argument(
        "--exact", action="store_true", help="compare every query with every vector"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Unusable arguments or paths end it with exit code 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as problem:
        parser.error(str(problem))
