SELECT * FROM sentence_fixes
