SELECT user_id, install_time, count(*) AS linhas FROM app_installs GROUP BY user_id, install_time HAVING count(*) > 1
