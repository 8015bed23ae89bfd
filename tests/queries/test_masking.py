import pytest

from feedwarden.queries.repositories import SECRET_SETTING, mask_personal_data
from tests.support import collect_by_key, jan, make_page, write_tables


def test_pseudonymizes_authors_deterministically_and_redacts_emails(spark, tmp_path):
    # All users, email addresses and secrets are synthetic.
    issues = [
        {
            "id": 1,
            "user": {"login": "kim"},
            "title": "Ask kim@mail.example.",
            "body": "@kim: lexer@2.1.0",
        },
        {"id": 2, "user": {"login": "kim"}},
        {"id": 3, "user": {"login": "Kim"}},
        {"id": 4, "user": None},
    ]
    pages = [
        make_page([issue], jan(1), repo_name=f"o/{issue['id']}") for issue in issues
    ]
    input_dir = write_tables(tmp_path, issues_raw=pages)

    def get_author_keys(**options):
        return collect_by_key(
            mask_personal_data(spark, input_dir, **options), "issue_id", "author_key"
        )

    masked = collect_by_key(mask_personal_data(spark, input_dir, "one"), "issue_id")
    assert (masked[1].title, masked[1].body, masked[2].body) == (
        "Ask [EMAIL].",
        "@kim: lexer@2.1.0",
        None,
    )
    assert masked[1].author_key == masked[2].author_key != masked[3].author_key
    assert masked[4].author_key is None

    spark.conf.set(SECRET_SETTING, "two")
    try:
        assert (
            get_author_keys()
            == get_author_keys(secret="two")
            != get_author_keys(secret="one")
        )
    finally:
        spark.conf.unset(SECRET_SETTING)
    with pytest.raises(ValueError, match=SECRET_SETTING):
        get_author_keys()
