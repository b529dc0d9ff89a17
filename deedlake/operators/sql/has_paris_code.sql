regexp_full_match(code_postal, '750(0[1-9]|1[0-9]|20)|75116')
