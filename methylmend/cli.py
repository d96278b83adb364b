"""Command-line interface for the folder imputation job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from methylmend.options import ImputeOptions, SearchOptions
from methylmend.plans.folder import METHODS, FolderJob, impute_folder
from methylmend.runtime.session import build_session


def parse_job(argv: Sequence[str] | None = None) -> tuple[FolderJob, bool]:
    """Parse command-line arguments into a ``FolderJob`` and a resume flag."""
    parser = argparse.ArgumentParser(
        prog="methylmend",
        description="Fill the missing methylation values of every BED file in a folder.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add("input_dir", help="folder of .bed and .bed.gz files")
    add("sites", help="Parquet catalogue of all CpG sites")
    add("output_dir", help="folder for the imputed files")
    add("--names", help="regular expressions, separated by commas, that select files")
    add("--blacklist", help="Parquet list of positions to leave out")
    add(
        "--method",
        choices=METHODS,
        default=FolderJob.method,
        help="interpolate, or train models",
    )
    add("--resume", action="store_true", help="skip the samples that are complete")
    add(
        "--compress",
        action="store_true",
        help="write block-gzipped files with an index",
    )
    add(
        "--no-header",
        action="store_true",
        help="the files begin with a call, not a header",
    )
    add(
        "--exclude-chromosomes",
        default=",".join(FolderJob.excluded_chromosomes),
        help="catalogue names, separated by commas; empty to impute all",
    )
    add(
        "--min-cov",
        type=int,
        default=ImputeOptions.min_cov,
        help="lowest trusted coverage",
    )
    add(
        "--max-distance",
        type=int,
        default=ImputeOptions.max_distance,
        help="bases from a gap to each neighbour; 0 for no limit",
    )
    add("--no-collapse", action="store_true", help="do not merge the strands")
    add(
        "--keep-single-strand",
        action="store_true",
        help="use sites called on one strand only",
    )
    add(
        "--max-runtime-secs",
        type=float,
        default=SearchOptions.max_runtime_secs,
        help="fitting time per sample",
    )
    add(
        "--max-models",
        type=int,
        default=SearchOptions.max_models,
        help="models per sample",
    )
    args = parser.parse_args(argv)

    job = FolderJob(
        input_dir=args.input_dir,
        sites=args.sites,
        output_dir=args.output_dir,
        names=args.names,
        blacklist=args.blacklist,
        method=args.method,
        options=ImputeOptions(
            min_cov=args.min_cov,
            max_distance=args.max_distance,
            collapse=not args.no_collapse,
            keep_single_strand=args.keep_single_strand,
        ),
        search=SearchOptions(
            max_runtime_secs=args.max_runtime_secs, max_models=args.max_models
        ),
        header=not args.no_header,
        excluded_chromosomes=tuple(filter(None, args.exclude_chromosomes.split(","))),
        compress=args.compress,
    )
    return job, args.resume


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("methylmend").setLevel(logging.INFO)
    try:
        job, resume = parse_job(argv)
        impute_folder(build_session(), job, resume=resume)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"methylmend: error: {error}") from error
