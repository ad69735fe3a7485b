-- A landed file is a CSV upload exactly when its name ends in '.csv' (case and spaces kept).
SELECT file_path, suffix(original_name, '.csv') AS accepted
FROM upload_files
