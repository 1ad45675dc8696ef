-- with: prepared
SELECT * FROM prepared
