"""All credentials below are made up for these tests."""
import re
import time

from lotwise.llm.secrets import assigned_literals, document_secrets, find_spans


def found(text):
    return [text[s:e] for s, e in assigned_literals(text)]


def test_literals_reach_sensitive_names_through_constants():
    code = 'X1 = "q9Zt7LmP2wVb"\nname = "q9Zt7LmP2wVc"\nclient.auth_token = X1\n'
    assert found(code) == ["q9Zt7LmP2wVb"]
    assert found('{"dbPassword": "hT5#kd92LLx", "colour": "hT5#kd92LLy"}') == ["hT5#kd92LLx"]
    assert found("DB_PWD=${PWD}\nauth_token: your-token-here\n") == []
    assert found("The secret: nobody knows. A key = idea.") == []


def test_literals_of_typed_and_chained_names():
    secret = "q9Zt7LmP2wVb"
    for code in ('api_token: str = "{}"', 'const secretKey: string = "{}"', 'password = pw = "{}"', 'pw = password="{}"', 'api_token: Optional[str] = "{}"',
                 'token: str | None = "{}"', "let api_token: &'static str = \"{}\";", 'var apiToken string = "{}"', 'note: password = "{}"',
                 'x = X1 = "{}"\nauth_token = X1', "auth_token: {}", "auth_token = {}"):
        assert found(code.format(secret)) == [secret], code
    assert found("auth_token = q9Zt7LmP2wVbA= # note") == ["q9Zt7LmP2wVbA="]
    assert found('title: str = "q9Zt7LmP2wVb"\ntoken: str\n') == []


def test_literals_in_any_notation():
    secret = "q9Zt7LmP2wVb"
    for code in ('auth_token = b"{}"', "auth_token = r'{}'", 'auth_token = f"{}"', 'auth_token = """{}"""', "auth_token = '''{}'''",
                 'auth_token = ("{}")', 'auth_token = (\n    "{}"\n)', 'config["auth_token"] = "{}"', "os.environ['AUTH_TOKEN'] = '{}'",
                 'auth_token = PREFIX + "{}"', 'auth_token = PREFIX+"{}"', 'auth_token = "{}" + suffix',
                 '<add key="auth_token" value="{}"/>', '{{"name": "auth_token", "value": "{}"}}',
                 "auth_token: |\n  {}\nother: 1", "auth_token: >-\n    {}\n"):
        assert found(code.format(secret)) == [secret], code
    assert found('auth_token = ("q9Zt7LmP2wVb"\n    "x8Rk3NvQ5yTc")') == [secret, "x8Rk3NvQ5yTc"]
    assert found('A = "q9Zt7LmP2wVb"\nauth_token = A + "x8Rk3NvQ5yTc"') == [secret, "x8Rk3NvQ5yTc"]
    for code in ('auth_token = os.getenv("AUTH_TOKEN_9x")', "auth_token = load(path)", '<add key="title" value="q9Zt7LmP2wVb"/>',
                 "auth_token: |\n  some words about q9Zt7LmP2wVb\n", "auth_token =", "auth_token = (((", 'auth_token = """q9Zt7LmP2wVb'):
        assert found(code) == [], code


def test_long_texts_take_linear_time():
    for piece in ("a=", "a=(", 'a="', 'a="""', "a: |\n  b\n", "a+", "((", "key=a ", "a:b=", "x = 'y' + "):
        start = time.process_time()
        find_spans(piece * (400_000 // len(piece)))
        assert time.process_time() - start < 10, piece


def test_fixed_patterns():
    text = 'é Api_Key: "abc" TOKEN= \'abcdef\' AKIA' + "A1" * 8 + " AKIA1 " + "0a" * 12 + " " + "f" * 23 + " ſecret=abcdefg"
    spans = [(k, text[s:e]) for s, k, e in find_spans(text) if k < 3]
    assert spans == [(0, "TOKEN= 'abcdef"), (1, "AKIA" + "A1" * 8), (2, "0a" * 12)]


def test_every_document_is_searched(spark, odd):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = document_secrets(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        assert r.n_hex == sum(len(m) >= 24 for m in re.findall("[0-9a-f]+", docs[r.doc_id]))
    assert sum(r.n_assign for r in rows) > 0
