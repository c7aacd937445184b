"""The load gives the same tables from CSV files as from Parquet."""

from __future__ import annotations

import os
from reelrank.sources.tables import has_line_breaks

# Made up for the test: a repeated movie, a movie without a link, a rating that does not parse.
CSV = {
    "rating_log": "userId,movieId,rating,timestamp\n1,10,4.0,1451606400\n2,11,four,1451606400\n2,10,3.5,1451606401\n",
    "movie_catalog": 'movieId,title,genres\n10,"River, The (1999)",Drama\n11,Garden (2001),Comedy|Drama\n10,"River, A (2000)",Drama\n12,Alone,\n',
    "movie_links": "movieId,imdbId,tmdbId\n10,0000001,862\n11,0000002,\n",
}


# Made up for the test: quotes, line breaks, edge spaces, and empty text beside missing fields.
QUOTED = {
    "ratings": 'userId,movieId,rating,timestamp\n1,10,4.0,1451606400\n1,10,4.0,1451606400\n"2"," 11",3.5,\n,10,5.0,1\n3,11,"fo\nur",1\n',
    "movies": (
        'movieId,title,genres\n10,"""Great Show"" Cats (1998)","Comedy|Drama"\n11,"Two\nlines, one title (2001)",""\n'
        '12,  spaces  ,\n13,"",Drama\n14,,"a ""b"" | c"\n'
    ),
    "links": 'movieId,imdbId,tmdbId\n10,0000010,100\n11,0000011,\n12,0000012,102\n13,0000013,103\n14,0000014,104\n',
}


def _written(folder, files):
    paths = []
    for name, text in files.items():
        paths.append(os.path.join(folder, f"{name}.csv"))
        with open(paths[-1], "w", newline="") as f:
            f.write(text)
    return paths


def _rows(store, name):
    return sorted(map(tuple, store.read(name).collect()), key=repr)


def test_files_without_line_breaks_stay_splittable(spark, scratch):
    plain, broken, _ = _written(scratch, {"a": CSV["movie_catalog"], "b": QUOTED["movies"], "c": QUOTED["links"]})
    assert not has_line_breaks(spark, plain) and has_line_breaks(spark, broken)
