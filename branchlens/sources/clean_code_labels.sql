SELECT * REPLACE (
    upper(rtrim(code_set, ' ')) AS code_set,
    upper(rtrim(code, ' ')) AS code,
    upper(rtrim(mnemonic, ' ')) AS mnemonic
)
FROM code_labels
