from actlake.llm import licenses


def test_variants_match_and_others_do_not(spark):
    mit = licenses.KNOWN["MIT"]
    commented = "\n".join(f" * {line}" for line in ["MIT Licence", "", "Copyright (c) 2020 Some One", *mit.upper().replace(". ", ".\n").splitlines()])
    rows = [
        (1, mit, "x"), (2, commented, "x"), (3, mit.replace("HOLDERS", "OWNERS").replace("sublicense", "sub-license"), None), (4, mit + " And more.", "x"),
        (5, None, None), (6, " -- ", "x"), (7, "© 2021 Me\n" + licenses.KNOWN["ISC"], "x"), (7, licenses.KNOWN["0BSD"], "x"), (8, "word " * 50_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license or "") for r in licenses.with_license(docs, licenses.known_licenses(spark)).collect())
    assert found == [(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, ""), (5, ""), (6, ""), (7, "0BSD"), (7, "ISC"), (8, "")]
    assert licenses.with_license(docs.limit(0), licenses.known_licenses(spark)).count() == 0


def test_common_licenses_are_found_whole_or_without_advice(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license: r.text for r in known.collect() if r.text == licenses.ADVICE.sub("", r.text)}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "MIT"} <= set(texts)
    bsd = texts["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    rows = [
        *texts.items(),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + bsd.replace("the copyright holder nor", "Some University nor").replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND")),
        ("GPL-2.0", texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        (None, texts["GPL-3.0"][5_000:]),
    ]
    found = licenses.with_license(spark.createDataFrame(rows, "name string, text string"), known).collect()
    assert len(found) == len(rows) and all(r.license == r.name for r in found)
